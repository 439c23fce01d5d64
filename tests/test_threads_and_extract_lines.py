"""Thread roots against a brute-force walk, and parsing of extract lines."""

from __future__ import annotations

import random

from threadlens.operators.trees import resolve_roots
from threadlens.schemas import STORY_EXTRACT
from threadlens.sources.extracts import invalid_lines, parse_lines


def brute_force_roots(stories, edges):
    out = {}
    for cid in edges:
        seen, cur, depth = {cid}, edges[cid], 1
        while True:
            if cur is None:
                out[cid] = (None, None)
                break
            if cur in stories:
                out[cid] = (cur, depth)
                break
            if cur not in edges or cur in seen:
                out[cid] = (None, None)
                break
            seen.add(cur)
            cur, depth = edges[cur], depth + 1
    return out


def test_roots_match_brute_force(spark):
    rng = random.Random(11)
    stories = set(range(1, 21))
    edges = {}
    for cid in range(100, 400):
        roll = rng.random()
        if roll < 0.3:
            edges[cid] = rng.choice(sorted(stories))
        elif roll < 0.9 and edges:
            edges[cid] = rng.choice(sorted(edges))
        elif roll < 0.95:
            edges[cid] = None
        else:
            edges[cid] = 99999  # an id in neither table
    # A long chain, a self-loop and a three-comment cycle fed by a reply.
    for i in range(500, 560):
        edges[i] = i - 1 if i > 500 else 1
    edges[600] = 600
    edges[601], edges[602], edges[603] = 602, 603, 601
    edges[604] = 603
    rows = [(c, p) for c, p in edges.items()] + [(101, edges[101])]  # one copied row
    comments = spark.createDataFrame(rows, "id long, parent long")
    story_df = spark.createDataFrame([(s,) for s in stories], "id long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in resolve_roots(comments, story_df).collect()}
    assert got == brute_force_roots(stories, edges)
    assert got[559] == (1, 60)


def story_lines(spark, lines):
    rows = [("extract-000/stories-0000.jsonl", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_extract_line_validity(spark):
    # Made-up extract lines: valid ones, then each kind of damage.
    lines = [
        '{"id": 1, "by": "a", "score": 5, "time": 10, "title": "T", "url": null, "text": "", '
        '"deleted": null, "dead": false, "descendants": 0, "author": "a"}',
        '  {"id": 2, "title": "caf\\u00e9", "kids": [3, 4]}  ',
        '{"id": 3, "title": "café"}',
        '{"id": 4, "score": "12"}',
        '{"id": 5, "score": 1.5}',
        '{"id": 6, "dead": "false"}',
        '{"id": 7, "title": 5}',
        '{"id": 8, "title": "trunc',
        '',
        'Wrote 1234',
        '[1, 2]',
        '{"id": 9} trailing',
    ]
    df = story_lines(spark, lines)
    good = parse_lines(df, STORY_EXTRACT)
    assert good.columns == ["file", "line_no"] + STORY_EXTRACT.fieldNames()
    rows = {r["id"]: r for r in good.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["title"] == rows[3]["title"] == "café"
    assert rows[1]["dead"] is False and rows[1]["url"] is None and rows[2]["score"] is None
    bad = {r["line_no"]: r["line"] for r in invalid_lines(df, STORY_EXTRACT, "story_lines").collect()}
    assert sorted(bad) == list(range(4, 13))
    assert bad[9] == ""


def test_extract_files_are_numbered_per_file_across_splits(spark):
    import os
    import tempfile

    from threadlens.sources.extracts import read_extract_lines

    root = tempfile.mkdtemp(prefix="threadlens-lines-")
    expected = {}
    for f in range(3):
        folder = os.path.join(root, f"extract-{f:03d}")
        os.makedirs(folder)
        # Made-up lines of varying length, including empty lines.
        lines = [("" if i % 17 == 0 else f'{{"id": {f * 1000 + i}, "title": "t{"x" * (i % 50)}"}}')
                 for i in range(400 + 150 * f)]
        name = f"extract-{f:03d}/stories-0000.jsonl"
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_extract_lines(spark, root)
        got = {(r["file"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected
