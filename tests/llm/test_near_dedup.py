import random

from rsvpflow.llm.near_dedup import Index, drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, class string"


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            x, y = sets[a], sets[b]
            if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def made_rows():
    dice = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = dice.choices(vocabulary, k=60)
    rows = []
    for _ in range(60):
        words = dice.choices(vocabulary, k=dice.choice([1, 4, 5, 12, 40, 90, 300])) + passage * (dice.random() < 0.5)
        for _ in range(dice.choice([1, 1, 2, 6])):
            rows.append((len(rows), " ".join(words), "x"))
            words = list(words)
            for _ in range(dice.choice([0, 1, 2])):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
    return [*rows, (1000, None, "x"), (1001, "", None), (1002, " \n", "x"), (1003, "One two", "x"), (1004, "one  TWO", "x")]


def results(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_matches_brute_force(spark):
    rows = made_rows()
    want = brute_force(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert results(near_duplicates(docs)) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == ["doc_id", "text", "class"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in want.items() if r[2]}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_few_links_among_many_documents_of_one_template(spark):
    """All pairs have 84 % in common and meet in few, crowded buckets; only the planted pairs are linked."""
    dice = random.Random(4)
    template = [f"t{i}" for i in range(200)]
    rows = [(i, " ".join(template + [f"d{i}x{k}" for k in range(18)]), "x") for i in range(400)]
    for i in dice.sample(range(400), 12):
        rows.append((1000 + i, rows[i][1] + " and more", "x"))
    dice.shuffle(rows)
    found = results(near_duplicates(spark.createDataFrame(rows, SCHEMA), index=Index(bands=2, rows=1)))
    assert {i: group for i, (_, group, _) in found.items()} == {i: i % 1000 for i, _, _ in rows}
