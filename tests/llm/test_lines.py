"""Line removal against a comparison of all lines."""

import random

from stormcart.llm import lines
from stormcart.llm.lines import remove_similar_lines


def shingles(line):
    return {line[k : k + 7] for k in range(max(1, len(line) - 6))}


def expected(texts):
    found = [(i, k, x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\x0b\x0c")]
    sets = [shingles(x) for _, _, x in found]
    group = list(range(len(found)))
    for i in range(len(found)):
        for j in range(i):
            same = len(sets[i] & sets[j])
            if same >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {found[k][:2] for k in range(len(found)) if group[k] != k}
    return [None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in enumerate(texts)]


def example():
    random.seed(11)
    vocabulary = ["der", "Äpfel", "of", "and", "été", *(f"word{k}x{k * k}" for k in range(400))]
    draw = lambda n: " ".join(random.choice(vocabulary) for _ in range(n))
    base = [draw(n) for n in (1, 2, 8, 30, 60, 60)]
    texts = [None, "", "\n \n\t\n", "a", "a\nb\na", "z" * 9000 + "\n" + "z" * 9001]
    for _ in range(50):
        own = [draw(random.randrange(1, 40)) for _ in range(random.randrange(4))]
        for line in random.sample(base, 2):
            own.append(line + random.choice(["", "", "!", " s"]) if len(line) > 100 else line)
        random.shuffle(own)
        texts.append("\n".join(own))
    return texts


def test_equals_comparison_of_all_lines(spark, monkeypatch):
    texts = example()
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, line int").repartition(3)
    wanted = expected(texts)
    assert [r.text for r in remove_similar_lines(frame).sort("doc_id").collect()] == wanted
    # The same with lists that are shuffled and buckets that are compared in parts.
    monkeypatch.setattr("stormcart.llm.rows.BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(lines, "BUCKET_LINES", 2)
    assert [r.text for r in remove_similar_lines(frame).sort("doc_id").collect()] == wanted


def test_repeated_rows_missing_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "b"), (2, None)], "doc_id long, text string")
    got = remove_similar_lines(frame).collect()
    assert len(got) == 4 and sum((r.text or "").count("b") for r in got) <= 2
    assert remove_similar_lines(frame.limit(0)).count() == 0


def test_repeated_ids_elsewhere_change_nothing(spark):
    rows = [(k, f"a line that all of these documents share\nown {k * k}") for k in range(1, 21)]
    schema = "doc_id long, text string"
    before = {r.doc_id: r.text for r in remove_similar_lines(spark.createDataFrame(rows, schema)).collect()}
    assert [k for k, text in before.items() if "share" in text] == [1]
    rows += [(99, "something else"), (99, "unrelated"), (None, "a line that all of these documents share")]
    after = {r.doc_id: r.text for r in remove_similar_lines(spark.createDataFrame(rows, schema)).collect()}
    assert {k: after[k] for k in before} == before
