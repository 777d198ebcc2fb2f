"""Token ids, packing, sequence files and edited counts against encoding each text by itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exchange_analytics.llm.packing import WINDOW, Corpus, Neighbours, pack_documents, pack_shard
from exchange_analytics.llm.sequence_files import SEQUENCE_LENGTH, SequenceReader, read_documents, write_sequences
from exchange_analytics.llm.token_counts import count_tokens, recount_tokens
from exchange_analytics.llm.tokens import TOKENIZER_FILE, BatchEncoder
from exchange_analytics.session import new_workspace

ODD = ["", None, " ", "a  b", " a", " a ", "foo \nbar", "x\n  y", "\n b", "it's  the 'll \t z", "tab\t x  ", "a\x1c b \x1cc",
       "  \n\n  q <|endoftext|> r", "two  <|endoftext|>  b", "a<|endoftext|>", "  x  y", "naïve  　 日本 語", "one", "one"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return lambda text: plain.encode(text or "", add_special_tokens=False).ids


def made_up_texts():
    """Invented texts: odd white space, repeats, and one much longer than a window."""
    random.seed(5)
    words = ["alpha", "beta,", "Gamma", "delta.", "42", "(x)", "ß", "ünder", "don't", "\n"]
    texts = [" ".join(random.choices(words, k=random.randint(1, 900))) for _ in range(30)]
    return ODD + texts + [" ".join(random.choices(words, k=30_000))]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_batches_equal_single_texts(tokenizer, encode):
    encoder = BatchEncoder(tokenizer, remembered=50)
    for texts in (made_up_texts(), made_up_texts()[20:], []):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [encode(t) for t in texts]


def test_packing_holds_every_id_once(spark, tokenizer, encode):
    texts = made_up_texts()
    pieces = sorted(pack_documents(documents(spark, texts), tokenizer).collect(), key=lambda r: (r.doc_id, r.start))
    at = dict.fromkeys(range(len(texts)), 0)
    for piece in pieces:
        ids = encode(texts[piece.doc_id]) + [1]
        own = ids[piece.start : piece.start + piece.length]
        assert piece.start == at[piece.doc_id] and piece.ids_crc32 == crc(own) and piece.doc_tokens == len(ids)
        assert np.frombuffer(piece.token_ids, "<u4").tolist() == own
        at[piece.doc_id] += piece.length
    assert all(n == len(encode(texts[i])) + 1 for i, n in at.items())
    filled = {}
    for piece in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert sorted(filled.values())[1:] == [WINDOW] * (len(filled) - 1)
    assert pack_documents(documents(spark, []), tokenizer).count() == 0


def test_neighbours_are_ranked_by_plain_bm25():
    rng = np.random.default_rng(2)
    documents_ = [np.minimum(rng.zipf(1.3, rng.integers(1, 60)), 50) for _ in range(200)]
    lengths = np.array(list(map(len, documents_)))
    holders = np.zeros(51)
    for document in documents_:
        holders[np.unique(document)] += 1
    index = Neighbours(np.concatenate(documents_), np.cumsum(lengths) - lengths, lengths, Corpus(200, lengths.mean(), holders))
    unused = rng.random(200) < 0.8

    def bm25(seed, other):
        total = 0.0
        for term in set(documents_[seed].tolist()):
            n = int((documents_[other] == term).sum())
            idf = np.log(1 + (200 - holders[term] + 0.5) / (holders[term] + 0.5))
            total += idf * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * lengths[other] / lengths.mean()))
        return total

    for seed in (0, 7, 100):
        expected = np.array([bm25(seed, other) for other in range(200)])
        assert np.allclose(index.scores(seed), expected, rtol=1e-5)
        found = list(index.ranked(seed, unused, at_once=16))
        assert sorted(found) == np.flatnonzero(unused & (expected > 0)).tolist()
        assert (np.diff(expected[found]) < 1e-5).all()


def test_packing_puts_related_documents_together(spark, tokenizer):
    rows = [(i, " ".join([("north wind storm", "bread oven flour")[i % 2]] * 40)) for i in range(40)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).collect()
    topics = {}
    for piece in pieces:
        topics.setdefault(piece.sequence_id, []).append(piece.doc_id % 2)
    assert sum(len(set(t)) > 1 for t in topics.values()) <= 1


def test_related_documents_meet_across_shards(spark, tokenizer):
    """Invented texts on 12 topics, in many times more text than one shard holds."""
    random.seed(6)
    topics = [random.sample(range(1000, 9999), 12) for _ in range(12)]
    rows = [(i, " ".join(f"the {random.choice(topics[i % 12])} of" for _ in range(100))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = pack_documents(table, tokenizer, shard_tokens=8 * WINDOW).collect()
    assert {p.doc_id for p in pieces} == set(range(600)) and len({p.sequence_id >> 32 for p in pieces}) > 5
    found = {}
    for piece in pieces:
        found.setdefault(piece.sequence_id, []).append(piece.doc_id % 12)
    same = sum(max(map(t.count, t)) for t in found.values())
    assert same > 0.7 * len(pieces)


def test_neighbours_are_found_by_any_term():
    """The first document shares only one of its 41 terms, its lightest, with the last one."""
    texts = [[*range(100, 140)] * 3 + [5], [*range(200, 240)], [*range(300, 340), 5]]
    offsets = np.cumsum([0, *map(len, texts)])
    holders = np.ones(400, np.int64)
    holders[5] = 2
    pieces = pack_shard(np.concatenate(texts), offsets, Corpus(3, offsets[-1] / 3, holders))
    assert [p[0] for p in pieces] == [0, 2, 1]


def test_sequence_files_give_back_every_document(spark, tokenizer, encode):
    texts = made_up_texts()
    path = new_workspace(spark, "test-sequences")
    parts = write_sequences(documents(spark, texts), path, tokenizer)
    at = 0
    for row in sorted(read_documents(spark, path, parts).collect()):
        ids = encode(texts[row.doc_id]) + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), crc(ids))
        at += len(ids)
    part = parts.orderBy("part").first()
    reader = SequenceReader(pa.memory_map(f"{path.removeprefix('file:')}/part-{part.part:06d}.arrow"))
    tokens, mask = reader.sequence((part.n_tokens - 1) // SEQUENCE_LENGTH)
    assert len(tokens) == SEQUENCE_LENGTH and mask.sum() == (part.n_tokens - 1) % SEQUENCE_LENGTH + 1
    empty = new_workspace(spark, "test-no-sequences")
    assert read_documents(spark, empty, write_sequences(documents(spark, []), empty, tokenizer)).count() == 0


def test_edited_counts_equal_counting_anew(spark, tokenizer, encode):
    """Edits made up for the test: anywhere, of any length, several per document, some beyond the end."""
    random.seed(8)
    texts = made_up_texts()
    docs = documents(spark, texts)
    edits, wanted = [], {i: t or "" for i, t in enumerate(texts)}
    for doc_id in range(0, len(texts), 2):
        for seq in range(5):
            text = wanted[doc_id]
            at, removed = random.randint(0, len(text) + 2), random.choice([0, 1, 5, 400])
            inserted = random.choice(["", " ", "x", " new words ", "\n", None])
            edits.append((doc_id, seq, at, removed, inserted))
            at = min(at, len(text))
            wanted[doc_id] = text[:at] + (inserted or "") + text[at + removed :]
    edits = spark.createDataFrame(edits, "doc_id long, seq int, at long, removed long, inserted string")
    counted = count_tokens(docs, tokenizer)
    for row in recount_tokens(docs, counted, edits, tokenizer).collect():
        assert row.text == wanted[row.doc_id]
        assert row.n_tokens == len(encode(row.text)), row.doc_id
        if row.doc_id == len(texts) - 1 and row.doc_id % 2 == 0:
            assert row.reencoded_chars < len(row.text) / 10
