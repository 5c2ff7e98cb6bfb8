"""Each corpus operator against a plain version, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import re

import numpy as np
import pytest

from conftest import rows_of
from lexiscan.llm import (
    exact_dedup,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    similarity_join,
    token_files,
    tool_calls,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, score string, size int"


def _texts() -> list[str | None]:
    """Made-up texts: random words with copies, near copies, shared passages, blanks and one long text."""
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice("abdeé漢") for _ in range(rng.randint(1, 7))) for _ in range(n))
    base, shared = say(80).split(), say(30)
    near = [" ".join(w if i != 11 * k % 80 else "new" for i, w in enumerate(base)) for k in range(12)]
    texts = [say(rng.randint(1, 60)) for _ in range(20)] + near + [say(20) + shared + say(5) for _ in range(4)]
    return [*texts, texts[0], texts[0].upper(), " ".join(base), None, "", " \n\t", "a", "x" * 5000, say(4000), "line one\nline one\n\n#$ 5", shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fold(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_text_counts(docs, empty):
    for r in quality_rules.apply_rules(docs, None).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(r.text or "")
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i : i + 5]), []).append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [line for line in (r.text or "").split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", r.text or ""))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in quality_rules.COUNTS) == expected
        assert r.kept == (not r.base_failed)
    assert quality_rules.apply_rules(empty, None).count() == 0


def test_models_tell_held_out_junk_from_prose(spark, empty):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["river", "stone", "light", "under", "green", "and", "the"]) for _ in range(60))
    junk = lambda: " ".join(rng.choice(["$$win", "##now", "click", "FREE!!", "%%"]) for _ in range(60))
    rows = [(i, junk() if i % 3 == 0 else prose()) for i in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(160)] + [(7, None), (None, 1)], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(docs, labels).collect()}
    judged = {r.doc_id: r.score for r in quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()}
    for found in (scores, judged):
        assert len(found) == 242 and all(0 <= s <= 1 for s in found.values())
        assert sum((found[i] >= 0.5) == (i % 3 != 0) for i in range(160, 240)) >= 76
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.where("label = 1")).collect()} == {1.0}
    assert quality_rules.train(docs, labels.where("label = 1")) is None
    assert quality_classifier.quality_scores(empty, labels).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = {r.doc_id: WORD.findall(_fold(r.text)) for r in docs.collect()}
    sets = {d: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for d, w in rows.items()}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    assert similarity_join.similar_documents(empty).count() == 0


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up words: one text, and variants of it with one to eight words replaced, some of them too far from all others.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = [list(base) for _ in range(300)]
    for k, words in enumerate(texts[1:], 1):
        for i in rng.sample(range(150), 1 + k % 8):
            words[i] = f"new{k}x{i}"
    sets = [{tuple(w[i : i + 5]) for i in range(146)} for w in texts]
    near = [[b for b, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y)] for x in sets]
    group = list(range(300))
    while (lower := [min(group[b] for b in close) for close in near]) != group:
        group = lower
    compared = []
    links = similarity_join._Verifier.links

    def counted(self, pairs):
        compared.append(pairs.count())
        return links(self, pairs)

    monkeypatch.setattr(similarity_join._Verifier, "links", counted)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in similarity_join.similar_documents(docs).collect()}
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < 150
    assert sum(compared) < 5 * len(texts)


def test_repeated_passages_match_a_scan_in_order(docs, empty):
    seen: set[bytes] = set()
    expected = {}
    for r in sorted(docs.distinct().collect()):
        data = (r.text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        expected[r.doc_id] = (len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest())
    found = repeated_passages.removal_digests(docs).collect()
    assert len(found) == docs.count() and {r[0]: tuple(r[1:]) for r in found} == expected
    cut = repeated_passages.without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("score <> 'kept' or size <> 1").count() == 0
    assert repeated_passages.without_repeats(empty).count() == 0


def test_many_small_suffix_buckets_give_the_same_passages(docs, monkeypatch):
    usual = rows_of(repeated_passages.removal_digests(docs))
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 256)
    monkeypatch.setattr(repeated_passages, "MAX_RANGES", 3)
    assert rows_of(repeated_passages.removal_digests(docs)) == usual


def test_only_frequent_starts_are_split_however_many_buckets(spark):
    """Made-up texts; the last 40 of them have one passage in common."""
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    passage = say(60)
    texts = [say(400) for _ in range(60)] + [say(400) + passage + say(100) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for buckets in (200, 200_000):
        _, starts = repeated_passages.splitters(docs, 50, len(texts), buckets)
        assert 1 <= len(starts) <= 4
        assert all(int(s).to_bytes(8, "big").decode() in passage for s in starts)


def test_repeated_passages_leave_documents_without_id_whole(spark):
    passage = "".join(map(chr, range(33, 120)))
    docs = spark.createDataFrame([(None, passage), (None, passage), (1, passage), (2, "x" + passage)], "doc_id bigint, text string")
    found = repeated_passages.without_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, passage), (0, passage), (1, passage), (2, "x")]


def test_exact_copies(docs, empty):
    rows = docs.collect()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(_fold(r.text), []).append(r.doc_id)
    expected = sorted(
        (r.doc_id, max(g), len(g), r.doc_id == max(g), hashlib.sha256(_fold(r.text).encode()).hexdigest())
        for r in rows
        for g in [groups[_fold(r.text)]]
    )
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_piece_ids_restore_every_text(docs, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = pieces.decode(pieces.encode(docs, model), model).withColumnRenamed("text", "back").distinct()
    assert docs.join(back, "doc_id").where("coalesce(text, '') <> back").count() == 0
    assert pieces.encode(empty, model).count() == 0
    checked = pieces.round_trip(docs, model)
    assert checked.where("restored").count() == docs.count()
    assert sorted(checked.drop("restored").collect()) == sorted(pieces.encode(docs, model).collect())
    encoder = pieces.PieceEncoder(model)
    text = " the inner thing▁ 漢字 xx".encode()
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        options = [(best[i][0] + encoder.piece[text[i:end]][0], i) for i in range(end) if text[i:end] in encoder.piece]
        score, i = max(options)
        best.append((score, [*best[i][1], encoder.piece[text[i:end]][1]]))
    score_of = {i: s for s, i in encoder.piece.values()}
    for ids in (list(encoder.stream([text[:9], text[9:]])), encoder._segment([text])[0]):
        assert b"".join(encoder.texts[i] for i in ids) == text and sum(score_of[i] for i in ids) == best[-1][0]


def test_token_files_hold_the_ids_of_whole_texts(docs, empty, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, start, len(ids), ids))
        start += len(ids)
    index = token_files.write_token_files(docs, path, scratch, end_id=2, length=16)
    found = sorted(map(tuple, token_files.token_digests(index).collect()))
    import zlib

    assert found == [(d, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, n, ids in expected]
    first = index.orderBy("part", "position").first()
    ids, mask = token_files.SequenceReader(first.file).sequence(0)
    assert len(ids) == len(mask) == 16 and ids[mask].tolist()[:3] == expected[0][3][:3]
    assert token_files.token_digests(token_files.write_token_files(empty, path, scratch, end_id=2)).count() == 0


def test_packed_pieces_fill_bins_without_overlap(spark):
    rng = random.Random(1)
    sizes = [(i, rng.choice([1, 5, 60, 100, 300])) for i in range(300)] + [(None, 3), (5, 7), (999, 0)]
    rows = packing.pack(spark.createDataFrame(sizes, "doc_id bigint, n_tokens bigint"), lengths=(16, 64, 128)).collect()
    assert sum(r.piece_tokens for r in rows) == sum(n for _, n in sizes)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.bin, []).append(r)
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: r.bin_start):
            assert r.bin_start == at
            at += r.piece_tokens
        assert held[0].bin_length == min(c for c in (16, 64, 128) if c >= at)
    assert sum(r.piece_tokens for r in rows) > 0.9 * sum(b[0].bin_length for b in bins.values())


def test_stored_pieces_are_numbered_without_moving_their_ids(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing.encoded(docs.repartition(5), path, 2, 16).write.parquet(f"{scratch}/encoded")
    numbered = packing.numbered_pieces(spark.read.parquet(f"{scratch}/encoded"), 16)
    numbers: dict[int, list[int]] = {}
    for r in numbered.collect():
        numbers.setdefault(r.piece_tokens, []).append(r.number)
    assert len(numbers) > 1 and all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert not any("ids#" in line for line in plan.splitlines() if "Aggregate" in line or "Window" in line)
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_packed_files_hold_every_id_once(docs, empty, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, lengths = Tokenizer.from_file(path), (16, 64, 128)
    odd = docs.union(docs.selectExpr("cast(null as bigint)", "text", "score", "size").where("text = 'a'"))
    index = packing.write_sequences(odd, path, scratch, end_id=2, lengths=lengths).collect()
    readers = {r.file: token_files.SequenceReader(r.file) for r in index}
    found: dict[int | None, list] = {}
    filled: dict[tuple, int] = {}
    for r in index:
        ids, mask = readers[r.file].sequence(r.sequence)
        assert len(ids) == r.bin_length and mask[r.bin_start : r.bin_start + r.piece_tokens].all()
        found.setdefault(r.doc_id, []).append((r.piece_start, ids[r.bin_start : r.bin_start + r.piece_tokens].tolist()))
        filled[r.file, r.sequence] = filled.get((r.file, r.sequence), 0) + r.piece_tokens
    for (file, sequence), tokens in filled.items():
        assert readers[file].sequence(sequence)[1].sum() == tokens
        batch = readers[file].file.get_batch(sequence // token_files.SEQUENCES_PER_BATCH)
        piece = batch["piece"][sequence % token_files.SEQUENCES_PER_BATCH].as_py()
        assert max(piece) == sum((r.file, r.sequence) == (file, sequence) for r in index)
    for doc_id, texts in itertools.groupby(sorted(odd.collect(), key=lambda r: r.doc_id or -1), lambda r: r.doc_id):
        texts = list(texts)
        expected = tokenizer.encode(texts[0].text or "", add_special_tokens=False).ids + [2]
        pieces_of = sorted(found[doc_id])[:: len(texts)]  # a repeated row is packed again
        assert len(found[doc_id]) == len(pieces_of) * len(texts)
        assert [i for _, ids in pieces_of for i in ids] == expected
    assert packing.write_sequences(empty, path, scratch, end_id=2).count() == 0


def test_shards_keep_copies_together_and_cuts_are_minimax(docs, empty):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    shard_of = {r.doc_id: r.shard for r in rows}
    by_text: dict[str | None, set[int]] = {}
    for r in docs.collect():
        by_text.setdefault(r.text, set()).add(shard_of[r.doc_id])
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.assign_shards(empty, 5).count() == 0
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert cuts == sorted(cuts) and largest == best


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Made-up calls: "b" needs "c", which comes later; "x" and "y" need each other.
    calls = spark.createDataFrame(
        [
            (1, 1, "b", "c", "find", '{"n": 2, "city": "Oslo"}'),
            (1, 3, "c", None, "find", '{"city": 5, "zip": 1}'),
            (1, 4, "x", "y", "find", "not json"),
            (1, 5, "y", "x", "find", None),
            (1, 6, None, None, "find", "{}"),
        ],
        "conv_id int, turn int, call_id string, needs string, tool string, arguments string",
    )
    results = spark.createDataFrame([("b", 9, "late"), ("b", 2, "early"), ("zz", 1, "lost")], "call_id string, turn int, content string")
    parameters = spark.createDataFrame(
        [("find", "city", "string", True), ("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean"
    )
    found = {r.call_id: r for r in tool_calls.linked_calls(calls.unionAll(calls), results, parameters).collect()}
    assert sorted(found, key=lambda c: found[c].position) == ["c", "b", "x", "y"]
    assert found["b"].call_json == '{"arguments":{"city":"Oslo","n":2},"id":"b","name":"find","type":"call"}'
    assert found["b"].result_json == '{"content":"early","id":"b","type":"result"}' and found["b"].problems == []
    assert found["c"].problems == ["unknown zip", "wrong type city", "no result"] and found["c"].result_json is None
    assert found["x"].problems == ["not an object", "cycle", "no result"]


def test_conversations_keep_every_turn_in_order(spark):
    # Made-up chat: each call needs the one before it, 4 has broken and 6 incomplete arguments, 8 needs the later 9.
    arguments = {2: '{"city": "Oslo"}', 4: '{"city": "Os', 6: '{"n": "5"}', 8: '{"city": "Rome"}', 9: '{"city": "Bonn"}'}
    needs = {4: "c2", 6: "c4", 8: "c9", 9: "c6"}
    calls = spark.createDataFrame(
        [(1, t, f"c{t}", needs.get(t), "find", a) for t, a in arguments.items()],
        "conv_id int, turn int, call_id string, needs string, tool string, arguments string",
    )
    results = spark.createDataFrame([("c2", 3, "sunny"), ("c6", 7, "rain")], "call_id string, turn int, content string")
    others = spark.createDataFrame(
        [(1, 0, "system", "Be brief."), (1, 1, "user", "Weather?"), (1, 5, "user", "And?"), (1, 10, None, "Bye."), (2, 0, "user", "Hi")],
        "conv_id int, turn int, role string, content string",
    )
    parameters = spark.createDataFrame(
        [("find", "city", "string", True), ("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean"
    )
    rows = sorted(tool_calls.conversation_messages(calls, results, others, parameters).collect())
    assert [r.position for r in rows] == [*range(1, 12), 1]
    say = [json.loads(r.message) for r in rows]
    told = [m.get("content") or m["id"] for m in say]
    assert told == ["Be brief.", "Weather?", "c2", "sunny", "c4", "And?", "c6", "rain", "c9", "c8", "Bye.", "Hi"]
    problems = {r.call_id: r.problems for r in rows if r.problems}
    assert problems == {
        "c4": ["not an object", "no result"],
        "c6": ["missing city", "wrong type n"],
        "c8": ["no result"],
        "c9": ["no result"],
    }


def test_shared_folders_keep_their_place_under_arrow_names():
    names = ["s3a://bucket/a", "dbfs:/a/b", "/a/b", "file:/a", "hdfs://host/a"]
    assert [token_files._arrow_name(n) for n in names] == ["s3://bucket/a", "/dbfs/a/b", "/a/b", "file:/a", "hdfs://host/a"]


def test_null_contents_stay_in_the_messages(spark):
    # A conversation made up for the test.
    calls = spark.createDataFrame([(1, 1, "a", None, "find", None)], "conv_id int, turn int, call_id string, needs string, tool string, arguments string")
    results = spark.createDataFrame([("a", 2, None)], "call_id string, turn int, content string")
    others = spark.createDataFrame([(1, 3, "user", None)], "conv_id int, turn int, role string, content string")
    parameters = spark.createDataFrame([("find", "query", "string", False)], "tool string, parameter string, type string, required boolean")
    found = tool_calls.conversation_messages(calls, results, others, parameters).orderBy("position").collect()
    said = [json.loads(r.message) for r in found]
    assert said[0]["arguments"] is None and said[1]["content"] is None and said[2]["content"] is None
