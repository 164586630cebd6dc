"""Brute-force reference implementations of the corpus queries."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words, width):
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def get_covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = build_ngrams(words, 8)
    counts = Counter(ngrams)
    n_repeated_words = len(
        get_covered_positions(
            (pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1), 8
        )
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def summarise_base_secrets(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)),
    )


def build_shingles(text, width=5):
    words = split_words((text or "").translate(LOWER))
    return set(build_ngrams(words, min(width, len(words)))) if words else set()


def near_duplicate_groups(docs, min_jaccard_pct=75, width=5):
    shingle_sets = [build_shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 100 * min_size >= min_jaccard_pct * max_size
            and groups[i] is not groups[j]
        ):
            n_shared = len(shingle_sets[i] & shingle_sets[j])
            if 100 * n_shared >= min_jaccard_pct * (min_size + max_size - n_shared):
                merged_group = groups[i] | groups[j]
                for row in merged_group:
                    groups[row] = merged_group
    return [
        (
            doc_id,
            len(shingles),
            min({docs[row][0] for row in group} - {None}, default=None),
        )
        for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups)
    ]


def compute_benchmark_overlap(docs, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in build_ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for pos, ngram in enumerate(build_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), len(sorted_ids), sha256(
            ",".join(sorted_ids)
        ), is_contaminated


def deduplicated_passages(docs, width=13):
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in (
            build_ngrams(split_words(text), width) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in docs:
        words = split_words(text)
        ngrams = build_ngrams(words, width) if doc_id is not None else []
        duplicate_positions = get_covered_positions(
            (pos for pos, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id),
            width,
        )
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )
        yield doc_id, len(words), len(duplicate_positions), sha256(deduplicated_text)
