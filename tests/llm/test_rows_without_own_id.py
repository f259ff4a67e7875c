"""Steps that drop documents decide on each row, also where ids repeat or are missing."""

from collections import Counter

from rsvpflow.llm.decontaminate import drop_contaminated
from rsvpflow.llm.exact_dedup import drop_copies
from rsvpflow.llm.near_dedup import drop_near_duplicates
from rsvpflow.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string"
LONG = " ".join(f"w{i}" for i in range(100))
ROWS = [(1, LONG), (1, LONG), (None, LONG), (None, "a clean text"), (None, "another one"), (None, "another one"), (2, "b"), (2, "c")]
ONE_EACH = Counter([(1, LONG), (None, "a clean text"), (None, "another one"), (2, "b"), (2, "c")])


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert rows(drop_copies(docs)) == ONE_EACH
    assert rows(drop_near_duplicates(docs)) == ONE_EACH


def test_only_contaminated_rows_go(spark):
    items = spark.createDataFrame([("i", LONG)], "item_id string, text string")
    assert rows(drop_contaminated(spark.createDataFrame(ROWS, SCHEMA), items)) == Counter(r for r in ROWS if r[1] != LONG)


def test_only_toxic_rows_go(spark):
    """The word that makes a text toxic is made up for the test."""
    learnt = [(i, f"grumbaoe text {i % 7}" if i % 2 else f"kind text {i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in learnt], "doc_id long, toxic int")
    unnamed = [(None, "grumbaoe text 3"), (None, "kind text 3"), (None, "kind text 3")]
    kept = rows(drop_toxic(spark.createDataFrame(learnt + unnamed, SCHEMA), labels))
    assert {r: n for r, n in kept.items() if r[0] is None} == {(None, "kind text 3"): 2}
