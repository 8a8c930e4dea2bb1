"""SimHash groups and connected components against plain Python."""

import random
import re

import xxhash

from stormcart.llm.components import connected_components
from stormcart.llm.simhash import link_fingerprints, simhash_groups


def components(nodes, links):
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_star_of_a_million_links(spark):
    star = spark.range(1, 1_000_001).selectExpr("500 as center", "id")
    found = connected_components(star).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(1, 999_999)]


def test_components_of_chains_stars_and_repeats(spark, monkeypatch):
    random.seed(1)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (-5, 100), (-5, 100)]
    links += [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(120)]
    random.shuffle(links)
    frame = spark.createDataFrame([*links, (None, 3)], "x long, y long").repartition(5)
    label = components({x for pair in links for x in pair}, links)
    wanted = {k: v for k, v in label.items() if k != v}
    assert {r.id: r.component for r in connected_components(frame).collect()} == wanted
    # The same where only ids with many links are broadcast.
    monkeypatch.setattr("stormcart.llm.components.BROADCAST_ENTRIES", 20)
    assert {r.id: r.component for r in connected_components(frame).collect()} == wanted
    assert connected_components(frame.limit(0)).count() == 0


def test_links_connect_every_pair_within_two_bits(spark):
    random.seed(2)
    values = {0, 2**64 - 1, 1, 3, 7, 15}
    for _ in range(60):
        x = random.getrandbits(64)
        for _ in range(5):
            values.add(x)
            for _ in range(random.randrange(1, 5)):
                x ^= 1 << random.randrange(64)
    signed = lambda x: x - 2**64 if x >> 63 else x
    close = [(signed(a), signed(b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    frame = spark.createDataFrame([(signed(x),) for x in values], "bits long").repartition(4)
    got = [(r.a, r.b) for r in link_fingerprints(frame).collect()]
    nodes = [signed(x) for x in values]
    assert components(nodes, got) == components(nodes, close)


def test_groups_equal_brute_force(spark):
    random.seed(3)
    draw = lambda n: " ".join(random.choice("The OF and Äpfel é a1 b2 c3 d4 e5 f6".split()) + str(random.randrange(99)) for _ in range(n))
    texts = [None, "", " \n", "one", "One two", "x" * 3000, draw(5000)]
    for _ in range(40):
        text = draw(random.randrange(3, 200))
        texts += [text, text.upper() if text.isascii() else text, text.replace(" ", "\n"), text + " tail"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(3)
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    label = components(range(len(texts)), links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(frame).collect()}
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in range(len(texts))}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, "q")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(frame).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash_groups(frame.limit(0)).count() == 0
