import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from rxcost.llm.packing import RANK_FILE, encoder, pack_documents, plan_packs
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


def reference_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_equal_those_of_the_vocabulary_file():
    encode, reference, rng = encoder(os.path.join(FOLDER, RANK_FILE)), reference_tokenizer(), random.Random(2)
    parts = ["a", "bc", " ", "  ", "\n", "\t", "\u00a0", "é", "12", "'s", "!", "<|endoftext|>", "漢", "\U0001f600", "\r\n", "I'm"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_long_runs_of_white_space():
    encode, reference = encoder(os.path.join(FOLDER, RANK_FILE)), reference_tokenizer()
    for space in (" ", "\n"):
        text = f"a{space * 2_000_000}b"
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids
    for size in (4095, 4096, 4097, 50_000):
        text = f"x{' ' * size}y{chr(10) * size}"
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "x9"], k=int(10 ** rng.uniform(0, 3.7)))) for _ in range(200)] + [None, ""]
    rows = pack_documents(documents(spark, texts)).collect()
    reference, pieces, packs = reference_tokenizer(), {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        packs.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for number, text in enumerate(texts, 1):
        ids, at = [*reference.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[number], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(array("I", ids[at : at + r["length"]]).tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in packs.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    tokens = sum(r["length"] for r in rows)
    assert len(packs) * 1024 < 1.05 * tokens + 1024


def test_plan_places_every_rank_once():
    rng = random.Random(4)
    lengths = {rng.randint(1, 64): rng.choice([1, 3, 1000]) for _ in range(30)} | {1: 7, 64: 5}
    plan, packs = plan_packs(lengths, 64), {}
    for length, runs in plan.groupby("length"):
        starts = [*runs["rank"], lengths[length]]
        for run, end in zip(runs.itertuples(), starts[1:]):
            for rank in range(run.rank, end):
                pack, copy = divmod(rank - run.rank, run.copies)
                packs.setdefault(run.sequence + pack, []).append((run.offset + copy * length, length))
    assert sum(map(len, packs.values())) == sum(lengths.values())
    for places in packs.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_repeated_rows_and_empty_table(spark):
    rows = pack_documents(documents(spark, ["same"] * 3, ids=[1, 1, None])).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
    assert pack_documents(documents(spark, [])).count() == 0
