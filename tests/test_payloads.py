"""Status of fetched edit payloads."""

from __future__ import annotations

from tessera.sources.payloads import ingest_edit_payloads, read_op_files


def test_only_whole_objects_with_ops_are_readable(spark):
    # Made-up payloads, some broken on purpose.
    good = {
        "empty": b'{"ops":[]}', "others": b'\n{"id":"e","name":"n","ops":[1,{"type":"UPDATE_ENTITY"},{"type":"CREATE_RELATION"},{"type":"X"}]}',
    }
    bad = {"tail": b'{"ops":[]} x', "two": b'{"ops":[]},{"ops":[]}', "closed": b'{"ops":[]}] x', "list": b"[]", "none": b'{"id":"e"}', "text": b'{"ops":"[]"}', "bytes": b'{"ops":["\xff"]}', "blank": b""}
    rows = spark.createDataFrame(list((good | bad).items()), "cid string, content binary")
    got = {r.cid: tuple(r)[1:] for r in ingest_edit_payloads(rows).collect()}
    assert got["empty"] == (False, None, None, 0, 0, 0) and got["others"] == (False, "e", "n", 4, 1, 1)
    assert all(got[cid] == (True, None, None, None, None, None) for cid in bad)


def test_many_op_files_share_tasks_and_keep_their_order(spark, tmp_path):
    for k in range(400):  # made-up edits of two ops each
        (tmp_path / f"{k}.json").write_text(f'[{{"type": "UPDATE_ENTITY", "entity": {{"id": "a{k}"}}}}, {{"type": "UPDATE_ENTITY", "entity": {{"id": "b{k}"}}}}]')
    ops = read_op_files(spark, str(tmp_path))
    assert ops.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.file.split("/")[-1], r.op_index, r.id) for r in ops.collect()} == {(f"{k}.json", i, f"{x}{k}") for k in range(400) for i, x in enumerate("ab")}
