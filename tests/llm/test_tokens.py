"""Token files and packing: exact round trips and gap-free sequences."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimsmith.llm import packing, shared_files, token_files, tokens
from claimsmith.llm.elias_fano import EliasFano
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")


@pytest.mark.parametrize("remembered", [40, 2_000_000])
def test_cached_tokenizer_equals_the_library(plain, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    pick, cached = random.Random(1), tokens.WordCachedTokenizer(tokens.tokenizer_file())
    parts = ["a", "word", "é", " ", "  ", "\n", ".", ",", "'s", "12", "\t", "end.", "日本", "\r\n", "!", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)]
    encoded = [ids for i in range(0, 3000, 200) for ids in cached.encode(texts[i:i + 200])]
    assert encoded == [plain(t)[:-1].tobytes() for t in texts]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2**40], list(range(0, 90_000, 7))])
def test_elias_fano_round_trip(values):
    found = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert found.values().tolist() == values
    assert [found.select(i) for i in range(0, len(values), 997)] == values[::997]
    assert len(EliasFano.encode(np.arange(0, 900_000, 9)).to_bytes()) < 100_000  # 64-bit numbers take 800,000


def test_token_files_round_trip(spark, documents, plain):
    files = token_files.write_token_files(documents(ODD), tokens.tokenizer_file())
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in rows) == sorted((i or -1, plain(t).tobytes()) for i, t in ODD)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    first = files.orderBy("file").first()
    with shared_files.open_file(first.path) as stream:
        opened = token_files.TokenFile(stream)
        assert opened.doc_id(0) == rows[0].doc_id and opened.ids(0).tolist() == np.frombuffer(rows[0].ids, "<u4").tolist()
    assert token_files.read_token_files(
        token_files.write_token_files(documents([]), tokens.tokenizer_file())).count() == 0


def test_packing_places_every_piece_once(spark, documents, plain):
    rows = packing.pack_documents(documents(ODD), tokens.tokenizer_file(), capacity=64, keep_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (6, None):
            texts[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    for placed in sequences.values():
        ends = [0] + [o + n for o, n in sorted(placed)]
        assert ends[:-1] == [o for o, _ in sorted(placed)] and ends[-1] <= 64
    for doc_id, text in ODD:
        if doc_id in texts:
            assert b"".join(p[2] for p in sorted(texts[doc_id])) == plain(text).tobytes()
    assert packing.pack_documents(documents([]), tokens.tokenizer_file()).count() == 0


def _fewest(sizes: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, rooms[:k] + (rooms[k] - sizes[i],) + rooms[k + 1:])
        place(i + 1, rooms + (capacity - sizes[i],))

    place(0, ())
    return best


def test_dominance_keeps_the_optimum():
    pick = random.Random(3)
    for _ in range(150):
        sizes = tuple(sorted((pick.randint(1, 20) for _ in range(pick.randint(1, 9))), reverse=True))
        fixed, left = packing.reduce_by_dominance({s: sizes.count(s) for s in sizes}, 20)
        rest = tuple(s for s, n in left.items() for _ in range(n))
        assert sum(n for _, n in fixed) + _fewest(rest, 20) == _fewest(sizes, 20)
