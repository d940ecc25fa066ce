"""SimHash groups, repeated passages and embedding groups against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from assayline.llm import embedding_dedup, line_dedup, packets, simhash
from assayline.llm.graph import connected_components
from tests.llm.corpora import ODD, SCHEMA, documents, prose


def components(near: np.ndarray, ids: list) -> dict:
    """Smallest id reachable over a matrix of links."""
    found = {}
    for start in range(len(ids)):
        seen, todo = {start}, [start]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()])) - seen
            seen |= new
            todo += new
        found[ids[start]] = min(ids[i] for i in seen)
    return found


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 3)     # most shards with links are cut into slices
    texts = [prose(i, 300) for i in range(8)]
    texts += [f"{t} {extra}" for t in texts[:5] for extra in ("one", "two three", "four", "five six")] + [None, "", texts[0]]
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    prints = np.array([slow_fingerprint(t) for t in texts], np.uint64)
    assert all(np.int64(r.fingerprint).view(np.uint64) == prints[r.doc_id] for r in rows)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert {r.doc_id: r.component_id for r in rows} == components(near, list(range(len(texts))))


def test_bk_trees_find_all_pairs():
    random = np.random.default_rng(3)
    values = np.unique(random.integers(0, 1 << 12, 400).astype(np.uint64))
    trees = simhash.BKTrees(values, np.zeros(len(values), np.int64))
    got = {(int(p), int(n)) for a, b in trees.within(values, np.zeros(len(values), np.int64), 3) for p, n in zip(a, b)}
    assert got == {(int(a), int(b)) for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)}


def test_one_document_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(documents(spark, ODD))
    rows = kept.collect()
    assert kept.columns == documents(spark, ODD).columns
    assert sorted((r.doc_id for r in rows), key=str) == sorted([0, 3, 3, 4, 6, 9007199254740993, None], key=str)
    assert simhash.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages_stay_once(spark):
    passage, own = prose(50, 64), [prose(i, 80) for i in range(4)]
    texts = [own[0], f"{own[1]} {passage} {own[0][:60]}", f"{passage} {own[2]}", f"{own[3]}\n{passage}", own[3], prose(9, 16) * 2]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(documents(spark, texts)).collect()}
    assert [passage in got[i] for i in range(6)] == [False, True, False, False, False, False]
    assert got[0] == texts[0] and got[1] == texts[1] and got[5] == texts[5]
    assert got[2].strip() == own[2] and got[3].strip() == own[3] and got[4] == ""


def test_passages_go_although_each_sentence_of_them_stood_elsewhere(spark):
    passage, own = prose(50, 64), [prose(i, 80) for i in range(2)]
    lines = [" ".join(passage.split()[i:i + 8]) for i in range(0, 64, 8)]
    short = [f"{prose(100 + i, 16)} {lines[i]} {lines[i + 1]} {prose(200 + i, 16)}" for i in range(7)]
    texts = [*short, f"{own[0]} {passage}", f"{passage} {own[1]}"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(documents(spark, texts)).collect()}
    assert [got[i] for i in range(8)] == texts[:8] and got[8].strip() == own[1]


def test_odd_texts_keep_their_content(spark):
    docs = documents(spark, ODD)
    got = line_dedup.drop_repeated_runs(docs)
    assert got.columns == docs.columns and got.exceptAll(docs).count() == 0 and got.count() == len(ODD)
    assert line_dedup.drop_repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", 4)
    random = np.random.default_rng(5)
    base = np.repeat(random.normal(size=(12, 64)), 10, axis=0)
    vectors = (base + random.normal(size=base.shape) * 0.12).astype(np.float32)
    vectors[20:25] = vectors[20]
    label = np.arange(len(vectors)) % 5 // 4
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, label))]
    odd = [None, [], [0.0] * 64, [1.0, None], [float("nan")] * 64, [float("inf")] * 64]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)] + [(300, rows[0][1], None), (301, [2.0], 1), (302, [1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.embedding_groups(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0
    want = components(near, list(range(len(vectors))))
    assert np.mean([got[i].component_id == want[i] for i in want]) >= 0.97
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (*range(200, 206), 300))
    assert (got[301].component_id, got[302].component_id, got[302].kept) == (301, 301, False)
    assert embedding_dedup.embedding_groups(frame.limit(0)).count() == 0


def test_lines_do_not_depend_on_the_texts_around():
    texts = [b"", b"One two. Three\nfour", b" \n", b"", b"!", b" Five\n", "É. à Été".encode(), b""]
    together, alone = line_dedup.Lines(texts), [line_dedup.Lines([t]) for t in texts]
    assert together.sizes.tolist() == [len(a.hashes) for a in alone] == [0, 3, 1, 0, 1, 2, 3, 0]
    assert together.hashes.tolist() == [h for a in alone for h in a.hashes.tolist()]
    assert together.words.tolist() == [n for a in alone for n in a.words.tolist()]


def without_repeated_runs(rows):
    """Texts less every line inside a run of 30 words that stands earlier, by comparing all runs."""
    cut = []
    for doc, text in rows:
        data = text.encode()
        starts = line_dedup.line_starts(data).tolist() + [len(data)]
        cut.append([data[a:b] for a, b in zip(starts, starts[1:])])
    first, runs = {}, []
    for n, ((doc, _), lines) in enumerate(zip(rows, cut)):
        offsets = np.cumsum([0, *map(len, lines)]).tolist()
        for i in range(len(lines)):
            words = 0
            for j in range(i, len(lines)):
                words += len(lines[j].split())
                if words >= line_dedup.MIN_WORDS:
                    run = tuple(line.strip() for line in lines[i:j + 1])
                    first[run] = min((doc, offsets[i]), first.get(run, (doc, offsets[i])))
                    runs.append((n, i, j, run, (doc, offsets[i])))
                    if words >= 3 * line_dedup.MIN_WORDS:
                        break
    gone = {(n, k) for n, i, j, run, here in runs if first[run] < here for k in range(i, j + 1)}
    return sorted((doc, b"".join(x for k, x in enumerate(lines) if (n, k) not in gone).decode())
                  for n, ((doc, _), lines) in enumerate(zip(rows, cut)))


def test_removed_lines_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(packets, "GROUP_BYTES", 3_000)
    draw = np.random.default_rng(11)
    pool = [" ".join(prose(i, 12, int(size)).split()) for i, size in enumerate(draw.integers(2, 12, 12))]
    texts = [" ".join(pool[k] for k in draw.integers(0, 12, draw.integers(1, 9))) for _ in range(40)]
    rows = [(int(i), t) for i, t in zip(draw.permutation(40), texts)] + [(7, texts[0]), (7, texts[3])]
    got = line_dedup.drop_repeated_runs(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == without_repeated_runs(rows)
