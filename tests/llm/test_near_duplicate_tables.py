"""Work tables of near-duplicate detection."""

from changelake.llm.minhash_join import near_duplicates
from changelake.workspace import checkpoint_root, folders


def test_only_tables_that_the_result_reads_stay(spark):
    pattern = f"{checkpoint_root(spark)}/*"
    before = set(folders(spark, pattern))
    words = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(1, words), (2, f"{words} more"), (3, "something else entirely here now")], "doc_id long, text string")
    found = near_duplicates(docs)
    assert {name.split("-")[0] for name in set(folders(spark, pattern)) - before} == {"sizes", "owners"}
    assert {row.doc_id: row.component_id for row in found.collect()} == {1: 1, 2: 1, 3: 3}
