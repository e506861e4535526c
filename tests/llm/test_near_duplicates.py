import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heedwise.llm import crowded_buckets, near_duplicates, queries
from heedwise.llm.alignment import banded_distance
from heedwise.llm.near_duplicates import (
    BLOCK_SIZE,
    find_duplicate_classes,
    deduplicate_by_class,
)
from heedwise.llm.order_minhash import OrderMinHash, Outline
from tests.llm.support import (
    make_documents_df,
    make_keyed_documents_df,
    generate_text,
    replace_words,
    read_sample_rows,
    make_near_duplicates_with_boilerplate,
    with_extra_columns,
    words,
)
from tests.support import collect_sorted_tuples

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(left, right):
    """Compute the Levenshtein distance by filling the full dynamic programming table row by row."""
    right = np.array(right)
    row = positions = np.arange(len(right) + 1)
    for i, symbol in enumerate(left, 1):
        row = np.append(i, np.minimum(row[:-1] + (right != symbol), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def find_links_brute_force(texts):
    """Yield every pair with edit similarity >= 0.8. Pruning is safe as each word unique to the longer text costs an edit."""
    word_hashes = {
        doc_id: list(map(hash, text.lower().split())) for doc_id, text in texts.items()
    }
    word_sets = {doc_id: set(hashes) for doc_id, hashes in word_hashes.items()}
    for shorter, longer in combinations(
        sorted(word_hashes, key=lambda doc_id: len(word_hashes[doc_id])), 2
    ):
        max_edits = len(word_hashes[longer]) // 5
        if (
            len(word_hashes[longer]) - len(word_hashes[shorter]) <= max_edits
            and len(word_sets[longer] - word_sets[shorter]) <= max_edits
        ):
            if (
                word_hashes[shorter] == word_hashes[longer]
                or edit_distance(word_hashes[shorter], word_hashes[longer]) <= max_edits
            ):
                yield shorter, longer


def assert_link_recall(classes, texts, recall):
    """Assert that each class is within one connected component and that links between distinct texts reach `recall`."""
    class_ids, links, roots = (
        dict(classes),
        list(find_links_brute_force(texts)),
        {doc_id: doc_id for doc_id in texts},
    )
    for link in links:
        new_root, old_root = sorted(map(roots.get, link))
        roots = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in roots.items()
        }
    assert class_ids.keys() == texts.keys() and len(set(roots.values())) > 20
    assert all(
        roots[doc_id] == roots[class_id] and class_id <= doc_id
        for doc_id, class_id in class_ids.items()
    )
    assert (
        np.mean(
            [
                class_ids[left] == class_ids[right]
                for left, right in links
                if texts[left] != texts[right]
            ]
        )
        >= recall
    )


def apply_random_edits(original, edit_rate, rng):
    """Replace each word with zero, one or two new words with probability `edit_rate`."""
    replacements = [
        (
            [f"new{rng.random()}"] * rng.randrange(3)
            if rng.random() < edit_rate
            else [word]
        )
        for word in original
    ]
    return [word for replacement in replacements for word in replacement]


def get_duplicate_class_ids(spark, *texts):
    return [
        class_id
        for _, class_id in collect_sorted_tuples(
            find_duplicate_classes(make_documents_df(spark, map(" ".join, texts)))
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.integers(0, 15))
def test_banded_distance_matches_full_edit_distance(left, right, limit):
    exact_distance = edit_distance(left, right)
    assert banded_distance(np.array(left), np.array(right), limit) == (
        exact_distance if exact_distance <= limit else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sampled=4, sketches=200)
    paragraphs = [generate_text(200, seed) for seed in range(8)]

    def collision_rate(variant):
        sketches = minhash.sketch_all(
            pa.array([" ".join(paragraphs), " ".join(variant)])
        )
        return np.mean(np.equal(*sketches.field("buckets").to_pylist()))

    assert collision_rate([f"{paragraph} edited" for paragraph in paragraphs]) > 0.7
    assert collision_rate(paragraphs[::-1]) < 0.05
    assert collision_rate(paragraphs * 3) < 0.05


@pytest.mark.parametrize("sampled", [1, 4])
def test_sketches_are_independent_of_batching(sampled):
    minhash = OrderMinHash(sampled=sampled)
    texts = ["", " ", "a " * 30, *(generate_text(size**2, 1) for size in range(20))] * 2
    unbatched = [
        sketch
        for text in texts
        for sketch in minhash.sketch_all(pa.array([text])).to_pylist()
    ]
    assert minhash.sketch_all(pa.array(texts)).to_pylist() == unbatched


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from("abcdefgh"), max_size=90),
    st.lists(st.sampled_from("abcdefgh"), max_size=90),
)
def test_lower_bounds_never_prune_true_matches(left, right):
    minhash = OrderMinHash(similarity=0.4)
    texts = sorted([left, right], key=len)
    profiles = minhash.profile_all(
        pa.array(map(" ".join, texts)), pa.array([[0], []])
    ).to_pylist()
    shorter, longer = (
        Outline.of(profile["length"], profile["parity"]) for profile in profiles
    )
    exact_distance = edit_distance(*([ord(word) for word in text] for text in texts))
    assert shorter.least_edits(longer) <= exact_distance
    assert minhash.are_near_copies(*(profile["words"] for profile in profiles)) == (
        5 * exact_distance <= 3 * len(texts[1])
    )


@pytest.mark.parametrize("block_size", [3, BLOCK_SIZE])
def test_classes_match_brute_force_alignment(spark, block_size):
    rng = random.Random(3)
    texts = [words(rng.randrange(60, 160), seed) for seed in range(6)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.uniform(0, 0.2), rng))
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(map(" ".join, texts)))
    classes_df = find_duplicate_classes(
        make_keyed_documents_df(spark, texts_by_id.items()), block_size=block_size
    )
    assert_link_recall(collect_sorted_tuples(classes_df), texts_by_id, recall=0.98)


def test_edit_distance_determines_duplicates_for_any_length_and_script(spark):
    short = words(100, "short")
    other = words(100, "other")
    halves = words(2000, "halves")
    long = words(100_000, "long")
    cjk_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x5000), k=2000))
    )
    pairs = [
        (short, short[:80], True),
        (other, other[:79], False),
        (halves, halves[700:] + halves[:700], False),
        (long, replace_words(long, range(0, 100_000, 500)), True),
        (
            words(300, "scattered"),
            replace_words(words(300, "scattered"), range(0, 300, 10)),
            True,
        ),
        ("one two three four five".split(), "one two 3 four five".split(), True),
        ("six seven eight nine".split(), "six seven eight 9".split(), False),
        ([cjk_text], [f"{cjk_text[:900]}字{cjk_text[901:]}"], True),
    ]
    class_ids = get_duplicate_class_ids(
        spark, *(text for pair in pairs for text in pair[:2])
    )
    assert class_ids == [
        2 * i + side * (not is_duplicate)
        for i, (*_, is_duplicate) in enumerate(pairs)
        for side in (0, 1)
    ]


def test_alignment_count_scales_linearly_for_texts_just_below_threshold(
    spark, monkeypatch
):
    boilerplate = words(80, "template")
    original_verify = near_duplicates._verified
    alignment_counts = Counter()

    def verify_spy(pairs_df, *args):
        alignment_counts[size] += pairs_df.distinct().count()
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    for size in (400, 800):
        texts = (
            boilerplate + [f"own{seed}x{i}" for i in range(21)] for seed in range(size)
        )
        assert get_duplicate_class_ids(spark, *texts) == list(range(size))
    assert 0 < alignment_counts[800] < 2.2 * alignment_counts[400]


def test_clusters_large_groups_of_exact_and_near_duplicates(spark):
    exact = words(60, "exact")
    near = words(120, "near")
    texts = [exact] * 2000 + [
        replace_words(near, [seed % 120], seed) for seed in range(2000)
    ]
    assert get_duplicate_class_ids(spark, *texts) == [0] * 2000 + [2000] * 2000


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    boilerplate = words(60, "passage")
    assert get_duplicate_class_ids(
        spark, *(boilerplate + words(20, seed) for seed in range(700))
    ) == list(range(700))


@pytest.mark.parametrize("words_per_section", [3000, crowded_buckets.WORDS_PER_SECTION])
def test_finds_all_links_in_oversized_buckets(spark, monkeypatch, words_per_section):
    monkeypatch.setattr(crowded_buckets, "WORDS_PER_SECTION", words_per_section)
    assert get_duplicate_class_ids(
        spark, *make_near_duplicates_with_boilerplate(100)
    ) == [doc_id - doc_id % 2 for doc_id in range(200)]


def test_sections_align_exactly_the_pairs_with_sufficient_word_overlap(monkeypatch):
    minhash = OrderMinHash(similarity=0.1)
    rng = random.Random(5)
    aligned_pairs = []
    monkeypatch.setattr(
        minhash, "are_near_copies", lambda *pair: aligned_pairs.append(frozenset(pair))
    )
    texts = [rng.choices(range(900), k=rng.randrange(1, 200)) for _ in range(60)]
    packed = [np.array(text, np.uint32).tobytes() for text in texts]
    rows = [
        (*sections, n % 2, n, n, packed[n])
        for sections in [(0, 0), (0, 1), (1, 1)]
        for n in range(60)
        if n % 2 in sections
    ]
    assert not list(crowded_buckets._link_section_pairs(minhash, iter(rows)))

    def is_candidate(left, right):
        max_length = max(len(left), len(right))
        return max_length - (
            Counter(left) & Counter(right)
        ).total() <= minhash.most_edits(max_length)

    pairs = [
        (left, right)
        for left, right in combinations(range(60), 2)
        if is_candidate(texts[left], texts[right])
    ]
    assert pairs and Counter(aligned_pairs) == Counter(
        frozenset((packed[left], packed[right])) for left, right in pairs
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(50, "text")
    rows = [
        (None, text),
        (None, text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, text.upper()),
    ]
    rows += [
        (6, "two words"),
        (7, "Two\twords"),
        (8, "two more"),
        (9, "one id"),
        (9, "for two texts"),
    ]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows),
        "class_id",
        "count",
        "rank",
        "row",
        "digest",
    )
    classes_df = find_duplicate_classes(docs_df)
    assert collect_sorted_tuples(classes_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 6),
        (8, 8),
        (9, 9),
    ]
    deduplicated_df = deduplicate_by_class(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    tied_df = docs_df.filter("doc_id = 6").selectExpr(
        "doc_id", "text", "explode(array('b', 'a', 'c')) AS source"
    )
    assert collect_sorted_tuples(
        deduplicate_by_class(tied_df, classes_df), "source"
    ) == [("a",)]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        (1, None),
        (4, text),
        (6, "two words"),
        (8, "two more"),
        (9, "for two texts"),
    ]


def test_sample_document_classes_match_brute_force(spark, data_dir):
    classes = collect_sorted_tuples(
        queries.near_duplicate_classes(spark, str(data_dir)), "doc_id", "class_id"
    )
    assert_link_recall(
        classes,
        {doc["doc_id"]: doc["text"] for doc in read_sample_rows(data_dir, "documents")},
        1,
    )
