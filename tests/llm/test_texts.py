"""Operators on texts against brute-force versions, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm import packing, pieces, repeated_passages, sharding, similar_texts, suffixes, text, token_counts, tokens

SCHEMA = "doc_id long, text string, lang string"


def some_texts(seed: int = 5) -> list[tuple]:
    """Made-up prose with copies, near copies, shared passages, odd and missing texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["an", "be", "tor", "ü", "mi", "que", "st"], k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(30)
    rows = [text(rng.randint(1, 80)) for _ in range(40)] + [base, base, base.upper()]
    for _ in range(12):
        own = base.split()
        for _ in range(rng.randint(1, 3)):
            own[rng.randrange(len(own))] = word()
        rows.append(" ".join(own))
    rows += [text(20) + "\n" + passage + " " + text(15) for _ in range(8)]
    rows += [None, "", " \t\n", "one", "two words", "x" * 300, "de " * 900, "😀" * 40, "😀" * 40, text(4000)]
    ids = rng.sample(range(500), len(rows))
    return [(i, t, "en") for i, t in zip(ids, rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(some_texts(), SCHEMA).repartition(5).cache()


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(0, 150)).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_array(text, 200).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_repeated_passages_match_a_scan_of_all_strings(documents):
    seen, want = set(), {}
    for doc_id, text, _ in sorted(some_texts(), key=lambda r: r[0]):
        data = (text or "").encode()
        removed, new = bytearray(len(data)), []
        for at in range(len(data) - 49):
            if data[at : at + 50] in seen:
                removed[at : at + 50] = b"\1" * 50
            new.append(data[at : at + 50])
        seen.update(new)
        kept = bytes(c for c, gone in zip(data, removed) if not gone)
        spans = len([run for run in bytes(removed).split(b"\0") if run])
        want[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.measure_repeats(documents).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 0
    texts = dict(repeated_passages.without_repeats(documents).collect())
    assert all("�" not in t for t in texts.values())


def test_long_texts_are_hashed_like_short_ones():
    """Texts longer than a block and a slice, one of them a single word."""
    rng = random.Random(8)
    long = " ".join(rng.choices(["Ab", "c", "de\n", "für"], k=500_000)).encode()
    rows = [b"x y", long, b"", b"z" * 700_000, b"a b c d"]
    column = pa.array(rows)
    assert sum(len(b) for b in text.slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]))) == len(rows)
    hashes, first = text.words(*text.flat(column))
    known = {}
    for row, (a, b) in zip(rows, zip(first[:-1], first[1:])):
        own = row.lower().split()
        assert len(own) == b - a
        for word, value in zip(own, hashes[a:b].tolist()):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    own = long.lower().split()
    assert len(text.shingle_sets(*text.flat(column), 2)[1]) == len(set(zip(own, own[1:])))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_texts_match_all_pairs(documents, words, percent):
    sets = {}
    for doc_id, text, _ in some_texts():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(own[k : k + words]) for k in range(len(own) - words + 1)] or ([tuple(own)] if own else [])
        sets[doc_id] = set(runs)
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if all(lowest[lowest[i]] == lowest[i] for i in sets):
            break
    got = {r[0]: (r[1], r[2]) for r in similar_texts.link_similar_texts(documents, words, percent).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in sets.items()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_keeps_every_token(documents):
    path = tokenizer("word_bpe_49k.json")
    whole = tokens.word_ids(path).tokenizer
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in some_texts()}
    rows = packing.pack_documents(documents, path, 256).collect()
    held = collections.defaultdict(list)
    for r in rows:
        own = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and len(own) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, want.values()))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(held) <= 1.05 * sum(map(len, want.values())) / 256 + 2


def test_word_ids_are_those_of_the_tokenizer():
    encoder = tokens.word_ids(tokenizer("word_bpe_49k.json"))
    rng = random.Random(1)
    letters = [chr(i) for i in range(1, 0x250)] + list("  ''<|>abst012") * 9 + ["<|endoftext|>", "́", " ", "😀"]
    for _ in range(1500):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == want


def test_pieces_are_those_of_the_library_and_decode_again(spark, documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(documents, path)
    assert dict(encoded.collect()) == {i: library.encode(t or "") for i, t, _ in some_texts()}
    assert dict(pieces.decode_pieces(encoded, path).collect()) == {i: t or "" for i, t, _ in some_texts()}


def test_pieces_of_odd_texts_are_those_of_the_library():
    """Random texts made up for the test: runs of blanks, marks, characters without a piece."""
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library, own, rng = SentencePieceProcessor(model_file=path), pieces.piece_transducer(path), random.Random(3)
    letters = [chr(i) for i in range(1, 0x250)] + list("   ▁  eeaaiittnnsshhrr12") * 12 + ["😀", "\u0301"]
    for text in ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(3000)] + ["x" * 20_000 + "ab" * 9000]:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text)


def test_token_counts_match_greedy_matching(documents):
    counter = token_counts.PieceCounter([bytes([b]) for b in range(256)] + [b"an", b"ant", b"torque", b"tor", b"queb", b"est"])
    known = {b"an", b"ant", b"torque", b"tor", b"queb", b"est"}
    for word in {w for _, t, _ in some_texts() for w in (t or "").split()}:
        left, count = word.encode(), 0
        while left:
            size = next(n for n in range(len(left), 0, -1) if n == 1 or left[:n] in known)
            left, count = left[size:], count + 1
        assert counter.count(word.encode()) == count
    rows = token_counts.count_tokens(documents, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(some_texts()) and all((r["n_tokens"] == 0) == (r["n_bytes"] == 0) for r in rows)


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rows = sharding.shard_documents(documents, 4).collect()
    text = {i: t for i, t, _ in some_texts()}
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for r in rows:
        shards[text[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(text)


def test_cuts_make_the_largest_shard_as_small_as_possible():
    def best(sizes, shards):
        if shards == 1 or len(sizes) < 2:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], shards - 1)) for k in range(1, len(sizes) + 1))

    rng = random.Random(3)
    for _ in range(60):
        sizes, shards = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        held = collections.Counter()
        for size, shard in zip(sizes, sharding.cuts(sizes, shards)):
            held[shard] += size
        assert max(held.values()) == best(sizes, shards) and max(held) < shards


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.measure_repeats(empty).count() == 0
    assert similar_texts.link_similar_texts(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0
    assert pieces.encode_pieces(empty, tokenizer("piece_bpe_32k.model")).count() == 0
