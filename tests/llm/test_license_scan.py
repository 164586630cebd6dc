import re

import pytest

from earshot.llm import license_scan, queries
from earshot.llm.license_scan import LshBanding, find_licenses
from earshot.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.helpers import assert_plan_scales, get_physical_plan
from tests.llm.brute_force import build_ngrams
from tests.llm.made_up import (
    assert_rows,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)


def build_license_shingles(text):
    return set(build_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 3))


def compute_containment_scores(docs, templates=TEMPLATES):
    best_scores = {}
    for doc_id, text in docs:
        doc_shingles = build_license_shingles(text)
        for name, _, license_text in templates:
            containment = len(
                build_license_shingles(license_text) & doc_shingles
            ) / len(build_license_shingles(license_text))
            if containment >= best_scores.get((doc_id, name), 0.8):
                best_scores[doc_id, name] = containment
    return [(*key, containment) for key, containment in best_scores.items()]


def test_sample_licenses_match_brute_force(spark, sample):
    docs = read_rows(sample, "documents", "doc_id", "text")
    matches = compute_containment_scores(docs)
    expected = [
        (
            doc_id,
            ",".join(
                sorted(name for matched_id, name, _ in matches if matched_id == doc_id)
            ),
        )
        for doc_id, _ in docs
    ]
    licenses_df = queries.document_licenses(spark, sample)
    assert matches and "Python" not in get_physical_plan(licenses_df)
    assert_plan_scales(licenses_df)
    assert_rows(licenses_df.select("doc_id", "licenses"), expected)


@pytest.mark.parametrize("max_keys", [license_scan.MAX_BROADCAST_KEYS, 0])
def test_detects_templates_at_every_offset_and_after_edits(
    frame, monkeypatch, max_keys
):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_KEYS", max_keys)
    templates = [
        *TEMPLATES,
        LicenseTemplate("Long", "restricted", generate_text("licence", 400)),
    ]
    texts = [
        "\n * ".join(
            [
                generate_text(offset, offset),
                *license_text.upper().split(),
                generate_text(-offset, 9 * (offset % 2)),
            ]
        )
        for _, _, license_text in templates
        for offset in range(8)
    ]
    texts += [
        apply_random_edits(license_text, n, n)
        for _, _, license_text in templates
        for n in (1, 2, 20, 40)
    ]
    matches_df = find_licenses(frame("documents", enumerate(texts)), templates)
    expected = compute_containment_scores(enumerate(texts), templates)
    assert_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_scattered_shingles_do_not_match(frame):
    text = f"under the MIT {generate_text(0, 200)} the MIT license"
    assert find_licenses(frame("documents", [(1, text)])).collect() == []


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["none", "odd"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, docs):
    dual_licensed = (
        [(1, generate_text(0, 20_000) + " All rights reserved. CC BY 4.0")]
        * 2
        * bool(docs)
    )
    licenses_df = queries.document_licenses(
        spark, write_tables(tmp_path, documents=docs + dual_licensed)
    )
    expected = [(1, 2, "CC-BY-4.0,LicenseRef-Reserved", "restricted", 1.0)] * len(
        dual_licensed
    )
    assert_rows(
        licenses_df, expected + [(doc_id, 0, "", None, None) for doc_id, _ in docs]
    )


@pytest.mark.parametrize("n_shingles", [1, 2, 3, 100])
def test_lsh_uses_fewest_bands_that_meet_target_recall(n_shingles):
    similarity = license_scan.min_jaccard_similarity(n_shingles, 0.8)
    banding = LshBanding.guaranteeing(0.9999, similarity)
    reduced_banding = LshBanding(banding.bands - 1, banding.rows)
    assert (
        banding.collision_chance(similarity)
        >= 0.9999
        > reduced_banding.collision_chance(similarity)
    )
