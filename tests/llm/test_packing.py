"""Tests for sequence packing: exact tokenizer round trips and the cutting-stock solver."""

import os
import subprocess
import sys
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rainshed.llm import tokens
from rainshed.llm.corpus import read_corpus
from rainshed.llm.cutting_stock import choose_patterns
from rainshed.llm.packing import assemble_sequences, pack_documents
from rainshed.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.support import documents, prose
from tests.support import collect_rows, sample_dir, collect_sorted_rows


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOT_BITS", 6)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 2_000)
    random = Random(1)
    fragments = [
        *"aB7.'sΣİ \t\n\x0b\x1c\x85\xa0\u0301\U0001f327\0",
        "  ",
        "<|endoftext|>",
        "word" * 20,
    ]
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        encoder = tokens.TokenEncoder(file.read())
    texts = [None, *("".join(random.choices(fragments, k=n % 30)) for n in range(401))]
    actual_ids = []
    for start in range(0, len(texts), 2):
        ids, offsets = encoder.encode(pa.array(texts[start : start + 2], pa.string()))
        actual_ids += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual_ids == encode_texts(texts, name)


def test_patterns_satisfy_demand_exactly():
    random = Random(1)
    for _ in range(30):
        demand = {
            random.randint(1, 40): random.choice([1, 3, 10**11]) for _ in range(12)
        }
        packed_counts = Counter()
        for pattern, num_bins in choose_patterns(demand, 40):
            assert sum(size * count for size, count in pattern.items()) <= 40
            packed_counts.update(
                {size: count * num_bins for size, count in pattern.items()}
            )
        assert packed_counts == demand


def test_column_generation_finds_optimum_where_first_fit_decreasing_needs_11000_bins():
    patterns = choose_patterns({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert sum(num_bins for _, num_bins in patterns) == 9_000


def test_planning_does_not_deadlock_after_fork(pytestconfig):
    """Starting Spark forks the process, after which NumPy's multithreaded solver can deadlock."""
    script = """
import os
from rainshed.llm.cutting_stock import choose_patterns
if not os.fork():
    os._exit(0)
os.wait()
choose_patterns(dict.fromkeys(range(1, 512), 10), 512)
"""
    subprocess.check_call(
        [sys.executable, "-c", script], cwd=pytestconfig.rootpath, timeout=60
    )


def test_query_packs_every_token_once_with_little_padding(spark):
    data_dir = sample_dir("sf0.001")
    doc_ids, texts = zip(*collect_rows(read_corpus(spark, data_dir), "doc_id", "text"))
    pieces = packed_pieces(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        pieces, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == sorted(
        (
            doc_id,
            start,
            crc32(token_ids_to_bytes([*ids, 2][start : start + 4096])),
            len(ids) + 1,
        )
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
        for start in range(0, len(ids) + 1, 4096)
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [(n, prose(n, n)) for n in range(30)]
    rows += [(30, None), (31, " "), (None, "no id"), rows[5], (32, prose(32, 5_000))]
    pieces = pack_documents(
        documents(spark, rows), get_tokenizer_path(), 2, 100, length_classes=30
    )
    unpacked_pieces = []
    for _, ids, count, offsets in collect_rows(
        assemble_sequences(pieces, pad_id=7, capacity=100)
    ):
        assert ids[4 * count :] == token_ids_to_bytes(
            [7] * (0 if count.bit_count() == 1 else 100 - count)
        )
        unpacked_pieces += [
            ids[4 * start : 4 * end]
            for start, end in zip(offsets, [*offsets[1:], count])
        ]
    assert sorted(unpacked_pieces) == sorted(
        token_ids_to_bytes([*ids, 2][start : start + 100])
        for ids in encode_texts(text for _, text in rows)
        for start in range(0, len(ids) + 1, 100)
    )
