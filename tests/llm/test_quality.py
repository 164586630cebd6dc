from earshot.llm import quality, queries
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_rows,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)


def assert_quality_metrics(spark, data_dir):
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_rows(
        verdicts_df.drop("kept"),
        [(i, *brute_force.compute_quality_metrics(text)) for i, text in docs],
    )
    return verdicts_df


def test_metrics_and_verdicts_on_sample_data(spark, sample):
    verdicts_df = assert_quality_metrics(spark, sample)
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)
    kept_by_doc_id = dict(verdicts_df.select("doc_id", "kept").collect())
    labels = read_rows(sample, "labels", "doc_id", "quality")
    assert sum(
        kept_by_doc_id[doc_id] == bool(label) for doc_id, label in labels
    ) > 0.93 * len(labels)


def test_metrics_on_edge_case_documents(spark, tmp_path):
    borderline_text = " ".join(
        [generate_text(1, 15), generate_text(2, 70), generate_text(1, 15)]
    )
    docs = [
        *make_edge_case_documents(),
        (1, borderline_text),
        (2, "a\n \n \na\na \n\n" + generate_text(3, 17)),
    ]
    verdicts = assert_quality_metrics(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    assert not any(row.kept and row.base_failed for row in verdicts)
    assert {1, 2} <= {row.doc_id for row in verdicts if row.kept}


def test_handles_empty_documents_table(spark, tmp_path):
    assert_quality_metrics(spark, write_tables(tmp_path, documents=[]))


def test_each_rule_rejects_its_target_regardless_of_order(frame):
    # Deliberately corrupted synthetic texts, keyed by the rule expected to reject them.
    text = generate_text(0, 60)
    text_by_rule = {
        None: text,
        "base": "too short",
        "symbols": text.replace(" ", "# "),
        "word_length": text.replace(" ", "x" * 20 + " "),
        "duplicate_lines": text + "\nagain" * 6,
        "shouting": text.upper(),
        "punctuation_runs": text.replace(" ", "!? "),
        "letterless_words": text.replace(" ", " 123 "),
        "bullet_lines": "\n".join(f"- {generate_text(n, 6)}" for n in range(9)),
        "cut_off_lines": "\n".join(f"{generate_text(n, 6)}..." for n in range(9)),
        "placeholder": text + " Lorem ipsum",
    }
    docs_df = frame("documents", enumerate(text_by_rule.values()))
    for cascade in (quality.RULES, quality.RULES[::-1]):
        verdicts_df = quality.apply_cascade(docs_df, cascade)
        assert_rows(
            verdicts_df.select("doc_id", "rejected_by"), enumerate(text_by_rule)
        )


def test_cascade_short_circuits_on_first_rejection(frame):
    cascade = [
        quality.QualityRule("long", "n_words > 30"),
        quality.QualityRule("trap", "raise_error(text)"),
    ]
    verdicts_df = quality.apply_cascade(
        frame("documents", [(1, generate_text(0, 60))]).repartition(2), cascade
    )
    assert verdicts_df.first().rejected_by == "long"


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "twin": 1.1, "cheap": 1.0, "rare": 1.0}
    rejection_counts = {"cheap twin slow": 50, "slow": 30, "rare": 4}
    outcomes = {frozenset(names.split()): n for names, n in rejection_counts.items()}
    assert quality.greedy_rule_order(costs, outcomes) == [
        "cheap",
        "rare",
        "slow",
        "twin",
    ]


def test_plan_cascade_puts_only_matching_rule_first(frame):
    docs_df = frame(
        "documents",
        [(n, generate_text(n, 40) + " lorem ipsum" * (n % 2)) for n in range(10)],
    )
    assert quality.plan_cascade(docs_df, quality.RULES[-3:])[0].name == "placeholder"
