import datetime as dt

from strata.operators import commits

SCHEMA = ("snapshot_id bigint, parent_snapshot_id bigint, table_name string, operation string, committed_at timestamp_ntz, "
          "run_id string, partition_month string, added_records bigint, deleted_records bigint")


def _snap(i, parent, table, minute, op="append"):
    return (i, parent, table, op, dt.datetime(2025, 1, 1, 0, minute), "r", "2024-01", 10, None)


def _walk(rows):
    """Brute-force chain walk, one step at a time."""
    by_id = {r[0]: r for r in rows}
    out = {}
    for table in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == table]
        head = max(mine, key=lambda r: (r[4], r[0]))
        seen, node, broken = [head[0]], head, False
        while node[1] is not None:
            parent = by_id.get(node[1])
            if parent is None or parent[2] != table:
                broken = True
                break
            if parent[0] in seen:
                break
            seen.append(parent[0])
            node = parent
        out[table] = (head[0], len(seen), seen[-1], broken)
    return out


def test_lineage_chains_match_brute_force(spark):
    rows = [_snap(i, i - 1 if i > 1 else None, "a", i) for i in range(1, 40)]
    rows += [_snap(100, 99, "b", 1), _snap(101, 100, "b", 2)]  # 99 is not listed: broken
    rows += [_snap(200, 201, "c", 1), _snap(201, 200, "c", 2)]  # a cycle
    rows += [_snap(300, 1, "d", 5)]  # parent listed for another table
    rows += rows[:3]  # listed twice
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["table_name"]: (r["head_snapshot_id"], r["chain_length"], r["root_snapshot_id"], r["broken"])
           for r in commits.snapshot_lineage_chains(df).collect()}
    assert got == _walk(list(dict.fromkeys(rows)))


def test_history_counts_each_snapshot_once(spark):
    rows = [_snap(1, None, "a", 1), _snap(2, 1, "a", 2, "overwrite"), _snap(2, 1, "a", 2, "overwrite")]
    got = commits.table_write_history(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["snapshot_count"], got["appends"], got["overwrites"], got["rows_added"], got["rows_deleted"]) == (2, 1, 1, 20, 0)
