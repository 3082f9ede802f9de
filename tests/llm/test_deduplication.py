"""Test the text deduplication operators against brute-force Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from authlens.llm import line_chunks
from authlens.llm.repeated_strings import remove_repeated_strings
from authlens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def place(doc_id):
    return float("inf") if doc_id is None else doc_id


def reference_substring_dedup(rows, length):
    def get_windows(text):
        data = (text or "").encode()
        return data, [data[pos : pos + length] for pos in range(len(data) - length + 1)]

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: place(row[0])):
        for window in get_windows(text)[1]:
            first_seen.setdefault(window, place(doc_id))
    for doc_id, text in rows:
        data, windows = get_windows(text)
        starts = [
            pos
            for pos, window in enumerate(windows)
            if first_seen[window] < place(doc_id)
        ]
        removed = {pos + offset for pos in starts for offset in range(length)}
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        yield doc_id, len(data), kept_bytes, tuple(
            sorted(pos for pos in removed if pos - 1 not in removed)
        )


@pytest.mark.parametrize("length, bucket_bytes", [(50, 1 << 20), (50, 200), (7, 400)])
def test_remove_repeated_strings_matches_reference(spark, length, bucket_bytes):
    rng = random.Random(1)
    long_text = generate_text(rng, 12_000)
    texts = [
        long_text,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "ab" * 90,
        "ba" * 40,
        long_text[:25],
        long_text[25:74],
        long_text,
    ]
    for _ in range(150):
        start = rng.choice([0, 300, rng.randrange(60_000)])
        size = rng.randint(35, 130)
        texts.append(
            generate_text(rng, rng.randrange(9))
            + long_text[start : start + size]
            + generate_text(rng, rng.randrange(9))
        )
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    duplicate_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    rows = [
        *zip(ids, texts),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text + other_text),
        (4, other_text),
        (None, duplicate_text + "!"),
    ]
    result_df = remove_repeated_strings(
        with_clashing_columns(documents(spark, rows)), length, bucket_bytes
    )
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            bytes(row.kept),
            tuple(span.start for span in row.removed),
        )
        for row in result_df.collect()
    ) == Counter(reference_substring_dedup(rows, length))


def reference_simhash(text):
    words = split_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def edited_copies():
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d e", "A  b\tc d\ne "]
    for _ in range(4):
        words = generate_text(rng, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = generate_text(rng, 1)
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[3],
        rows[3],
        (rows[3][0], generate_text(rng, 30)),
        (None, texts[-1]),
    ]


def reference_near_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        [row[0] for row in rows],
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    return fingerprints, components


def test_simhash_groups_match_reference_connected_components(spark, edited_copies):
    fingerprints, (_, component_ids) = reference_near_duplicate_groups(edited_copies)
    assert 10 < len(set(component_ids)) < len(set(fingerprints)) - 30
    actual = find_near_duplicate_groups(
        documents(spark, edited_copies), block_rows=3
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(
        zip((doc_id for doc_id, _ in edited_copies), fingerprints, component_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, edited_copies
):
    _, (groups, component_ids) = reference_near_duplicate_groups(edited_copies)
    docs_df = with_clashing_columns(documents(spark, edited_copies))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        dict(zip(groups, component_ids)).values()
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        find_near_duplicate_groups(documents(spark, []), max_distance=5)


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [0, *(xxhash.xxh64_intdigest(line.encode(), 42) for line in lines)]
    # Flip the sign bit so the hashes compare as signed integers.
    rolling_hashes = [
        current ^ (previous << 1 | previous >> 63) % 2**64 ^ 2**63
        for previous, current in pairwise(hashes)
    ]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    return [
        "\n".join(lines[start:end])
        for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: place(row[0])):
        kept_lines = []
        for chunk in reference_chunks(text or ""):
            if not ("\n" in chunk and split_words(chunk) and chunk in seen):
                kept_lines += chunk.split("\n")
            seen.add(chunk)
        removed_count = (text or "").count("\n") + 1 - len(kept_lines)
        results[doc_id, text] = (doc_id, text and "\n".join(kept_lines), removed_count)
    return [results[row] for row in rows]


@pytest.mark.parametrize("digests_collide", [False, True])
def test_removes_duplicate_line_chunks_at_any_offset(
    spark, monkeypatch, digests_collide
):
    if digests_collide:
        original_hash = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda value: (
                original_hash(value) % 2
                if str(value) == "chunk"
                else original_hash(value)
            ),
        )
    rng = random.Random(3)

    def generate_lines(count):
        return [generate_text(rng, 8) for _ in range(count)]

    shared_block = generate_lines(30)
    texts = [
        "\n".join(
            [*generate_lines(offset), *shared_block, *generate_lines(3), "footer"]
        )
        for offset in range(8)
    ]
    texts += [
        texts[0],
        "\n".join(generate_lines(12) * 3),
        "\n\n\n",
        "\n\n\n",
        *EDGE_CASE_TEXTS * 2,
        "\n".join(generate_lines(9000)),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = line_chunks.deduplicate_lines(docs_df)
    assert deduplicated_df.select("document.*").dtypes == docs_df.dtypes
    actual = [
        tuple(row)
        for row in deduplicated_df.select(
            "document.doc_id", "text", "n_removed_lines"
        ).collect()
    ]
    assert Counter(actual) == Counter(reference_line_dedup(rows))
    removed_counts = {doc_id: count for doc_id, _, count in actual}
    assert (
        removed_counts[0] == 0
        and removed_counts[8] == 34
        and all(removed_counts[offset] >= 20 for offset in range(1, 8))
    )
