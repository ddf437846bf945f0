import random

import pytest

from lendmart.llm import line_dedup
from lendmart.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_near_duplicates,
)


def brute_force(texts: list[str | None], percent: int) -> dict[int, tuple]:
    seen_token_sets, results = [], {}
    for doc_id, text in enumerate(texts):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            tokens = set(line.lower().encode().split())
            overlaps = (
                (len(tokens & other), len(tokens) + len(other))
                for other in seen_token_sets
            )
            if not tokens or not any(
                100 * n >= percent * (size_sum - n) for n, size_sum in overlaps
            ):
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return results


@pytest.mark.parametrize("percent, common_level", [(80, 34), (55, 10)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, percent, common_level):
    monkeypatch.setattr("lendmart.llm.line_dedup._COMMON_LEVEL", common_level)
    monkeypatch.setattr("lendmart.llm.line_dedup.LINES_PER_SALT", 8)
    rng = random.Random(percent)
    lines = generate_near_duplicates(
        percent, [1, 3, 5, 10, 25, 80, 300], copies=60, edit_rate=0.15
    )
    lines += [
        *generate_near_duplicates(0, [40_000], copies=2, edit_rate=0.01),
        *["", " \r"] * 10,
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts = [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]
    rows = collect_by_id(dedup_lines(make_documents(spark, texts), percent))
    assert {i: tuple(row)[1:] for i, row in rows.items()} == brute_force(texts, percent)


def test_removed_lines_still_match_later_duplicates(spark):
    texts = ["a b c d\n\na  b\tc d e", "a b c d e f\nd c b a a\na b c\n"]
    rows = collect_by_id(dedup_lines(make_documents(spark, texts)))
    assert [rows[0].text, rows[1].text] == ["a b c d\n", "a b c\n"]


def test_matching_is_case_insensitive_and_output_preserves_case(spark):
    first_text = "The Quick brown Fox jumps\nÄrger im Büro"
    texts = [
        first_text,
        "THE QUICK\tBROWN FOX JUMPS\närger IM BÜRO\nthe quick Brown fox jumps far\nNew",
    ]
    rows = collect_by_id(dedup_lines(make_documents(spark, texts)))
    assert [(rows[i].text, rows[i].n_removed) for i in (0, 1)] == [
        (first_text, 0),
        ("New", 3),
    ]


def test_word_frequencies_are_not_materialized_per_row(spark, capsys):
    lines_df = line_dedup._hash_lines(make_documents(spark, ["a b"]))
    line_dedup._distinct_lines(lines_df, line_dedup._JaccardThreshold(80)).explain()
    assert "AS levels" not in capsys.readouterr().out


@pytest.mark.parametrize("percent", [80, 40])
def test_lines_match_across_size_buckets(spark, percent):
    texts = []
    for size in [*range(1, 42), 64, 79, 128, 256]:
        min_match_size = -(-size * percent // 100)
        for lengths in [
            (size, min_match_size),
            (min_match_size, size),
            (size, min_match_size - 1),
        ]:
            words = [f"w{len(texts)}_{position}" for position in range(size)]
            texts.append("\n".join(" ".join(words[:length]) for length in lengths))
    rows = collect_by_id(dedup_lines(make_documents(spark, texts), percent))
    assert {i: tuple(row)[1:] for i, row in rows.items()} == brute_force(texts, percent)


def test_shared_word_has_distinct_join_keys_for_dissimilar_line_sizes(spark):
    lines_df = spark.createDataFrame(
        [(n, [77]) for n in (6, 12, 50)], "size int, prefix array<long>"
    )
    entries = line_dedup._entries(lines_df, line_dedup._JaccardThreshold(80)).collect()
    assert len({entry.token for entry in entries}) == len(entries) == 3


def test_near_duplicates_of_first_line_are_removed_without_candidate_search(
    spark, monkeypatch
):
    probe_counts = []
    original_candidates = line_dedup._candidates

    def candidates_spy(later_df, earlier_df, threshold):
        probe_counts.append(later_df.count())
        return original_candidates(later_df, earlier_df, threshold)

    monkeypatch.setattr(line_dedup, "_candidates", candidates_spy)
    shared_prefix = " ".join(f"w{position}" for position in range(30))
    rows = collect_by_id(
        dedup_lines(
            make_documents(spark, [f"{shared_prefix} own{i}" for i in range(20)])
        )
    )
    assert [rows[i].n_removed for i in range(20)] == [0] + [1] * 19
    assert sum(probe_counts) == 0
