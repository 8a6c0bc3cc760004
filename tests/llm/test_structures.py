"""Token files, dataset manifests and repaired conversations, against direct computations on made-up rows."""

import heapq
import os
import random
import tempfile
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import dialogues, merkle, token_files

TEXTS = [" ", "  ", "\n", " \n", "a", "'s", "'", "é", "à", " ", "　", "12", ".", "?!", "<|endoftext|>", "日本", "\x00", "\U0001F600", "the", " The"]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 32])
def test_packed_bits(bits):
    for n in (0, 1, 7, 8, 9, 500):
        ids = np.random.default_rng(n).integers(0, 1 << bits, n, dtype=np.uint64)
        packed = token_files.pack_bits(ids, bits)
        assert len(packed) == -(-n // 8) * bits and np.array_equal(token_files.unpack_bits(packed, bits, n), ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_in_pieces(name, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES", 2000)
    monkeypatch.setattr(token_files, "MEMORY_BYTES", 4000)
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXTS, k=rng.randrange(40))) for _ in range(3000)] + [None, "x" * 9000]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    found = [x.tolist() for ids, counts in encoder.encode(pa.array(texts)) for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files(spark):
    from tokenizers import Tokenizer

    texts = [(5, "one two"), (3, None), (-1, ""), (None, "no id"), (5, "one two"), (4, "long text " * 450_000), (9, "é <|endoftext|>")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(3)
    path = tempfile.mkdtemp(prefix="token-files-") + "/files"
    token_files.write_token_files(docs, path, tokenizer_file(), end_id=7, file_ids=1000)
    plain = Tokenizer.from_file(tokenizer_file())
    at = 0
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    for (doc_id, text), row in zip(sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)), rows, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [7]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)
    contents = [r.content for r in spark.read.format("binaryFile").load(path).where("length > 0").collect()]
    largest = token_files.TokenFile(max(contents, key=len))
    whole = largest.ids(0, largest.header["ids"])
    assert largest.header["bits"] == 16 and len(contents) > 1
    for a, b in ((0, 0), (0, 1), (30_001, 30_005), (1, len(whole))):
        assert np.array_equal(largest.ids(a, b), whole[a:b])
    token_files.write_token_files(docs.limit(0), path + "-none", tokenizer_file())
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def test_manifest(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # small pieces, so that trees take several of them
    monkeypatch.setattr(merkle, "PIECE", 4)
    rows = [(i, g, digest(str(i), str(g))) for g, n in ((None, 5), ("", 1), ("a", 37), ("é", 16), ("b", 2)) for i in range(n)]
    rows += [(None, "a", digest("no id")), (3, "b", digest("3")), (3, "b", digest("3"))]
    df = spark.createDataFrame(rows, "id long, kind string, leaf string").withColumn("claim", F.when(F.col("id") % 5 == 4, "x").otherwise(F.col("leaf")))
    manifest = merkle.build_manifest(df.repartition(5), "kind", "id")
    groups = {}
    for i, g, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(g, []).append(leaf)
    kinds = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree(groups[g]) for g in kinds}
    top = tree([trees[g][-1][0] for g in kinds])
    want = {}
    for n, g in enumerate(kinds):
        for i, leaf in enumerate(groups[g]):
            proof = []
            for levels, k in ((trees[g], i), (top, n)):
                for level in levels[:-1]:
                    proof += level[k ^ 1:(k ^ 1) + 1]
                    k >>= 1
            want.setdefault((g, leaf), []).append(proof)
    for chosen in (None, manifest.leaves.where("id % 3 = 1 or id is null")):
        found = merkle.prove_rows(manifest, chosen, claim="claim").collect()
        assert len(found) == (len(rows) if chosen is None else sum(r[0] is None or r[0] % 3 == 1 for r in rows))
        for r in found:
            assert r.root == top[-1][0] and r.subroot == trees[r.kind][-1][0] and r.proof in want[r.kind, r.leaf]
            assert (r.folded_root == r.root) == (r.claim == r.leaf)
    none = merkle.build_manifest(df.limit(0), "kind", "id")
    assert merkle.prove_rows(none).count() == 0


def cheapest(turns):
    """By Dijkstra's search over turns and the last role."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, kept = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, list(kept)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in after[last]:
                heapq.heappush(heap, (cost + 5, edits + "I", i, role[0], (*kept, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, kept))
            if fault not in ("blank", "duplicate"):
                for new, edit in ((role, "K"), ("user", "R"), ("assistant", "R")):
                    if new and new[0] in after[last]:
                        heapq.heappush(heap, (cost + (edit == "R") + 5 * (fault == "truncated"), edits + edit, i + 1, new[0], (*kept, (new, text))))


def test_repaired_conversations(spark):
    rng = random.Random(4)
    said = ["Hello.", "Why?", "cut of", "", "  \n", None, "Yes! ", "é."]  # made-up chat turns
    talks = {c: [(rng.choice([k, k, k + 1]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(said) if rng.random() < 0.5 else f"Turn {k}.")
                 for k in range(rng.choice([1, 2, 4, 6, 9]))] for c in range(300)}
    talks[300] = [(k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(3000)]
    rows = [(c, *t) for c, turns in talks.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"at": F.lit(1), "said": F.lit("x")}).repartition(5)
    report, repaired = dialogues.repair_conversations(df)
    report = {r.conv_id: r for r in report.collect()}
    kept, digests = {}, {r.conv_id: r.sha256 for r in dialogues.conversation_digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(report) == len(talks)
    for c, turns in talks.items():
        order = lambda t: (t[0], t[1] is not None, t[1] or "", digest(*(("-" if v is None else f"{len(v.encode())}:{v}") for v in (str(c), t[1], t[2]))))
        seen, faults = set(), []
        for _, role, text in sorted(turns, key=order):
            end = (text or "").strip(" \t\n\r\v\f")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            faults.append((role, text, fault))
        cost, edits, result = cheapest(faults)
        r = report[c]
        assert (r.cost, r.audit, kept.get(c, [])) == (cost, edits, result)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == kind for _, _, f in faults) for kind in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in turns}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        if result:
            assert digests[c] == sha256("\n".join(f"{a}:{b}" for a, b in result).encode()).hexdigest()
    assert all(x.count() == 0 for x in dialogues.repair_conversations(df.limit(0)))
