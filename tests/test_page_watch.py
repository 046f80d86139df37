"""The watch for pages that many people edit at once, on changes made up here."""

from changelake.streaming.page_watch import CHANGE_SCHEMA, read_bursts, start_page_watch

MIDNIGHT = 1741046400


def test_bursts_are_read_while_they_go_on_and_survive_restarts(spark, tmp_path):
    changes, out, checkpoint = (str(tmp_path / name) for name in ("changes", "out", "checkpoint"))

    def arrive(name, *edits):
        """Edits as (editor, seconds after midnight); then the bursts so far."""
        rows = [(f"{who}{at}", "edit", False, "w", "T", who, MIDNIGHT + at) for who, at in edits]
        spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{changes}/{name}")
        stream = spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", True).parquet(changes)
        start_page_watch(stream, out, checkpoint, editors=3, available_now=True).awaitTermination()
        return sorted((int(r.started.timestamp()) - MIDNIGHT, int(r.ended.timestamp()) - MIDNIGHT, r.editors, r.changes)
                      for r in read_bursts(spark, out).collect())

    assert arrive("none") == []
    assert arrive("a", ("ann", -300), ("bob", -200), ("ann", -100), ("eve", 450), ("bob", 5000)) == []
    # The burst begins before midnight with a late edit, and goes on as more people come.
    assert arrive("b", ("cat", -50)) == [(-50, 450, 4, 5)]
    assert arrive("c", ("dan", 500), ("dan", 500)) == [(-50, 500, 5, 6)]
    # A second one is apart, until edits in between join them.
    assert arrive("d", ("ann", 1400), ("cat", 1500), ("dan", 1600)) == [(-50, 500, 5, 6), (1600, 1600, 3, 3)]
    assert arrive("e", ("eve", 900), ("bob", 1000)) == [(-50, 1600, 5, 11)]
