"""Fingerprint groups, token alignment and the filter audit against brute-force versions, on small made-up rows with odd cases."""

import hashlib
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash

from payscope.llm import filter_audit, simhash_groups, token_alignment
from payscope.llm.word_table_bpe import pieces, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, fingerprint string, part string, n long"
WORDS = "the cat sat on a MAT while seven old dogs slept under Émile's table and nobody 42 cared naïvely 日本".split()


def rows_of(texts):
    return [(i, text, "de" if i % 3 else None, "x", "y", 1) for i, text in texts]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: NULL, empty, blank, very long, repeated, nearly repeated, odd white space and signs."""
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=300)) for _ in range(6)]
    near = [b.replace(" cat ", " x ", n) for b in base for n in (1, 2, 3)]
    odd = [None, "", " \n\t ", "a", "ends blank ", " starts", "a  b\n\n c d <|endoftext|> <s> f", "word " * 30_000, "A　B \n \n C", "▁ x", "LOUD & 100 %", "z" * 5000]
    return list(enumerate([*base, *near, base[0], base[0], None, *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*rows_of(texts), *rows_of(texts[:2]), (None, "a", None, "x", "y", 1)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids, linked):
    """The smallest linked id of each, by repeated passes over all pairs."""
    least = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_follow_the_votes_of_shingles():
    words = "one Two three  four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(2)]
    expected = sum(1 << bit for bit in range(64) if all(h >> bit & 1 for h in hashes))
    assert simhash_groups.fingerprint(b"one Two three  four", 3) == expected
    assert simhash_groups.fingerprint(b"Two", 3) == xxhash.xxh64_intdigest("two", seed=42)
    assert simhash_groups.fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("most_compared", [1024, 2])
def test_fingerprint_groups_equal_comparing_all(docs, texts, most_compared):
    prints = {i: simhash_groups.fingerprint((t or "").encode(), 3) for i, t in texts}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash_groups.fingerprint_groups(docs, 3, most_compared).collect()
    assert len(found) == len(texts) + 3
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert len(set(expected.values())) < len(expected) - 5
    alone = next(r for r in found if r.doc_id is None)
    assert alone.component_id == next(i for i, t in texts if t == "a")


def test_links_within_three_bits_are_found_in_both_ways(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 20)
    flipped = [int(b) ^ sum(1 << int(bit) for bit in draw.choice(63, n, replace=False)) for b in base for n in (1, 2, 3, 4, 6)]
    values = sorted({*map(int, base), *flipped})
    expected = components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    prints = spark.createDataFrame([(v,) for v in values], "id long")
    for most in (1024, 1):
        links = [(r.a, r.b) for r in simhash_groups.near_links(prints, most).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert components(values, lambda a, b, known={*links, *((b, a) for a, b in links)}: (a, b) in known) == expected


def test_fingerprint_groups_of_nothing(none):
    assert simhash_groups.fingerprint_groups(none).count() == 0


def plain_alignment(text, tokenizer, model, a_bytes, b_bytes):
    if not text:
        return 0, 0, 0, "", Counter()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    if b"".join(b_bytes[i] for i in b) != b" " + text.encode():
        return 0, 0, 0, "", Counter()
    ends_a, ends_b = np.cumsum([len(a_bytes[i]) for i in a]), np.cumsum([len(b_bytes[i]) for i in b])
    groups, links, start = [], Counter(), 0
    for cut in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
        own = [i for i, end in zip(a, ends_a, strict=True) if start < end <= cut]
        other = [i for i, end in zip(b, ends_b, strict=True) if start < end <= cut]
        groups.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
        links.update((x, y) for x in own for y in other)
        start = cut
    return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_alignment_equals_comparing_all_offsets(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    tokenizer.encode_special_tokens = True
    aligner = token_alignment.Aligner(tokenizer_file(), token_alignment.read_model())
    short = [(i, t) for i, t in texts if len(t or "") < 5000]
    plain = {i: plain_alignment(t, tokenizer, aligner.b, pieces(tokenizer_file()), aligner.b_bytes) for i, t in short}
    counts = Counter(pair for *_, links in plain.values() for pair in links)
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    found = token_alignment.align_tokenizers(spark.createDataFrame(rows_of(short), SCHEMA), tokenizer_file(), token_alignment.read_model()).collect()
    assert len(found) == len(short)
    for r in found:
        n_a, n_b, n_groups, digest, links = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links) == (n_a, n_b, n_groups, digest, links.total())
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
    everything = token_alignment.align_tokenizers(docs, tokenizer_file(), token_alignment.read_model())
    assert everything.count() == len(texts) + 3


def test_large_groups_count_repeated_tokens():
    aligner = token_alignment.Aligner(tokenizer_file(), token_alignment.read_model())
    a, b = np.array([5] * 100 + [6]), np.array([7] * 60 + [8])
    pairs, times, of = aligner._links(a, b, *(np.array([x]) for x in (0, 0, len(a), len(b), 0)))
    key = lambda x, y: x << token_alignment.ID_BITS | y
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == {key(5, 7): 6000, key(5, 8): 100, key(6, 7): 60, key(6, 8): 1}
    assert not of.any()


def test_alignment_of_nothing(none):
    assert token_alignment.align_tokenizers(none, tokenizer_file(), token_alignment.read_model()).count() == 0


def test_common_ends_are_all_offsets_of_both():
    draw = random.Random(2)
    for _ in range(50):
        a, b = (sorted({*draw.sample(range(1, 200), draw.randint(0, 80)), 200}) for _ in range(2))
        found = token_alignment.common_ends(np.array(a), np.array(b), np.array([len(a)]))
        assert [a[i] for i in found] == sorted({*a} & {*b})


def test_trie_holds_the_smallest_id_of_each_text():
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 6))).encode() for _ in range(300)]
    trie = filter_audit.Trie()
    ends = [trie.insert(text, i) for i, text in enumerate(texts)]
    assert [end.smallest for end in ends] == [texts.index(text) for text in texts]


def failed_letters(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        first = min((float("inf") if i is None else i) for i, other, *_ in rows if (other or "") == text)
        yield ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
               + "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
               + "E" * (first < (float("inf") if doc_id is None else doc_id)))


def test_audit_equals_playing_every_order_on_documents(spark, docs, texts):
    labels = [(0, 1, 0), (1, 0, 1), (24, 1, 1), (25, 1, 1), (25, 0, 0), (26, None, 1), (999, 1, 1), (None, 1, 1)]
    rows = [tuple(r) for r in docs.collect()]
    letters = list(failed_letters(rows))
    assert Counter(r.failed for r in filter_audit.failures(docs).collect()) == Counter(letters)
    good, toxic = ({i for i, *marks in labels if i is not None and marks[at] == 1} for at in (0, 1))
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for (doc_id, _, lang, *_), failed in zip(rows, letters, strict=True):
            gone = False
            for step, letter in enumerate(order, 1):
                out = expected.setdefault((lang or "", order, step), Counter())
                removed = letter in failed and not gone
                shares[lang or "", letter] += removed
                out.update(kept=not gone and not removed, removed=removed, redundant=letter in failed and gone, unique_fails=failed == letter,
                           good_lost=removed and doc_id in good, toxic_lost=removed and doc_id in toxic)
                gone |= removed
    found = filter_audit.play_orders(filter_audit.failures(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected) == 2 * 120 * 5
    for r in found:
        out = expected[r.part, r.filter_order, r.step]
        assert {name: r[name] for name in out} == dict(out)
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_audit_of_nothing(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.play_orders(filter_audit.failures(none), labels).count() == 0

