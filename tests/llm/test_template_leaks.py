"""Benchmark items in documents with edits inside, and items that are mostly names or numbers."""

from ledgerloom.llm.template_leaks import find_leaks

TRIP = "a train leaves Boston with 1200 people on board and it reaches the coast after they have slept for long"
TITLE = "Who Wrote The Great Northern Saga And When Was It First Printed In Old Norway"
SUM = "add 12 and 30 and 45 and 7 and 81 and 9 then take 4 from 16"


def test_values_of_other_length_and_items_of_values(spark):
    texts = {
        1: TRIP.replace("Boston", "New York"),
        2: TRIP.replace("1200", "1 200"),
        3: TRIP.replace("and it reaches", "and it soon reaches"),
        4: f"Well. {TITLE} Then more.",
        5: f"so {SUM} or so",
        6: TITLE.lower(),
        7: "a train leaves Boston with 1200 people on board while nobody looks at it from the hill over there",
        8: f"{TRIP} Denver",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, TRIP), (2, TITLE), (3, SUM)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (6, 2), (8, 1)}
    assert got[1, 1] == 1 and got[3, 1] == got[8, 1] == 0
