"""Benchmark items too short for a shingle are found word for word."""

from transitwx.llm.decontaminate import find_leaks


def test_short_items_match_word_for_word(spark, corpus, prose):
    long = prose(5, 60)
    items = [(1, "Zanzibar"), (2, "the last dodo"), (3, "to be or not"), (4, ""), (5, None), (6, "the last dodo"), (7, long)]
    texts = ["in zanzibar,", "the last", "dodo to be", "or not", "See The  last; dodo! To be, or not?", None, "", f"{prose(6, 50)} {long} zanzibar"]
    docs = corpus(*enumerate(texts)).coalesce(1)
    for chosen, want in ((items, {(0, 1), (4, 2), (4, 3), (4, 6), (7, 1), (7, 7)}), (items[:3], {(0, 1), (4, 2), (4, 3), (7, 1)})):
        found = find_leaks(docs, spark.createDataFrame(chosen, "item_id long, text string")).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
