import random

from panelcast.llm.lines import dedup_lines, repeated_lines


def brute(rows, limit=50):
    """Lines to remove: every smallest full run of lines that stands earlier in the corpus, told by its text."""
    seen, runs = {}, []
    for key, text in sorted((k, t) for k, t in rows if t is not None):
        lines = text.split("\n")
        size = [len(x.split()) for x in lines]
        spans = set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                if sum(size[i: j + 1]) > limit:
                    spans.add((i, j))
                    break
            for j in range(i, -1, -1):
                if sum(size[j: i + 1]) > limit:
                    spans.add((j, i))
                    break
        runs += [(key, i, j, "\n".join(lines[i: j + 1])) for i, j in sorted(spans)]
    out = {}
    for key, i, j, text in runs:
        first = seen.setdefault(text, (key, i, j))
        if first != (key, i, j) and (first[0] != key or i > first[2]):
            out.setdefault(key, set()).update(range(i, j + 1))
    return out


def corpus_lines():
    pick = random.Random(11)

    def line(n):
        return " ".join(pick.choice("abcdefghijklmnop") * pick.randint(1, 4) for _ in range(n))

    passages = [[line(60)], [line(30), line(25)], [line(20), "", line(20), line(5), line(9)], [line(10), line(10)]]
    rows = []
    for i in range(60):
        parts = [line(pick.randint(1, 30)) for _ in range(pick.randint(0, 5))]
        for passage in pick.sample(passages, pick.randint(0, 3)):
            at = pick.randint(0, len(parts))
            parts[at:at] = passage
        rows.append((i, "\n".join(parts)))
    again = line(40)
    return rows + [(60, None), (61, ""), (62, "\n".join([again] * 7)), (63, rows[5][1]), (64, rows[5][1] + "\nnew")]


def test_equals_brute_force(spark):
    rows = corpus_lines()
    docs = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in rows],
                                 "doc_id long, text string, hash string, repeats int, _key int").repartition(4)
    wanted = brute(rows)
    assert any(len(lines) > 1 for lines in wanted.values())
    found = dedup_lines(docs)
    assert found.columns == docs.columns
    for row in found.collect():
        text = dict(rows)[row.doc_id]
        if text is not None:
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in wanted.get(row.doc_id, ()))
        assert row.text == text, row.doc_id
    assert found.count() == len(rows)


def test_paragraphs_in_another_order_are_another_passage(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(15)) for x in "abcd")
    first, other = "\n\n".join([a, b, c, d]), "\n\n".join([a, c, b, d])
    rows = [(0, first), *[(i, other) for i in range(1, 6)], (6, first)]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: first, 1: other} | dict.fromkeys(range(2, 7), "")


def test_odd_tables(spark, docs, no_docs, corpus):
    assert dedup_lines(no_docs).count() == 0 and repeated_lines(no_docs).count() == 0
    assert dedup_lines(docs.union(docs)).count() == 2 * len(corpus)
