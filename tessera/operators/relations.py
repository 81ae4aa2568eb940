"""Folding relation ops into the relation table.

Two folds with different rules:

* Within one edit, the ops on one relation id collapse into one change by a
  transition table (rows: pending change, columns: next op):

  ========  ==========  ===========================  ============================  ======
  pending   Create      Update                       Unset                         Delete
  ========  ==========  ===========================  ============================  ======
  Create    new Create  Create, non-null patched     Create, flagged fields null   Delete
  Update    new Create  Update, patches merged       Update, flagged dropped       Delete
  Unset     new Create  new Update                   new Unset                     Delete
  Delete    new Create  new Update                   Delete                        Delete
  ========  ==========  ===========================  ============================  ======

* Across edits, in chain order: a Create on a missing id inserts it, owned by
  the edit's space; a Create on a live id overwrites only the six hint fields
  (space and version hints, position, verified), nulls included; an Update
  patches non-null hints and an Unset nulls flagged hints of a live row and do
  nothing to a missing one; a Delete removes the row only when it comes from
  the owning space.

The cross-edit fold is written as an associative composition of small
*summaries* so that one relation id with a huge history never lands whole in
one task: changes are composed per (id, block), then per (id, block bucket),
then per id.  A summary of a run of changes holds

* ``h``: the patch the run applies to the hints of a row that stays alive,
* ``d``: the row the run leaves when it starts from a missing id,
* ``kills``: for each space that deletes in the run, the row left when the
  input row is owned by that space (its life ends at the first such delete
  and the rest of the run starts from missing).

Each group holds at most one block's changes, one bucket's blocks, or the
buckets of the chain, so group size is bounded by the chain's shape rather
than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HINTS = ("from_space_id", "from_version_id", "to_space_id", "to_version_id", "position", "verified")
# Names of the hint fields as they appear in an op's unset_fields list, in HINTS order.
UNSET_NAMES = ("from_space", "from_version", "to_space", "to_version", "position", "verified")
CORE = ("entity_id", "type_id", "from_entity_id", "to_entity_id")
RELATION_KINDS = ("CREATE_RELATION", "UPDATE_RELATION", "UNSET_RELATION_FIELDS", "DELETE_RELATION")
CREATE, UPDATE, UNSET, DELETE = 0, 1, 2, 3
CHANGE_NAMES = ("CREATE", "UPDATE", "UNSET", "DELETE")

_HINT_TYPES = {h: ("boolean" if h == "verified" else "string") for h in HINTS}


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


# ---------------------------------------------------------------- in-edit squash

def _change(k: Column, core: dict, hints: dict, flags: dict) -> Column:
    return F.struct(
        k.cast("int").alias("k"),
        *[core[c].alias(c) for c in CORE],
        *[hints[h].cast(_HINT_TYPES[h]).alias(h) for h in HINTS],
        *[flags[h].cast("boolean").alias(f"u_{h}") for h in HINTS],
    )


def _squash_step(acc: Column, x: Column) -> Column:
    core = {c: acc[c] for c in CORE}
    no_flags = {h: F.lit(False) for h in HINTS}
    patched = _change(acc["k"], core, {h: F.coalesce(x[h], acc[h]) for h in HINTS}, no_flags)
    nulled = _change(acc["k"], core, {h: F.when(x[f"u_{h}"], _null(_HINT_TYPES[h])).otherwise(acc[h]) for h in HINTS}, no_flags)
    pending_cu = acc["k"].isin(CREATE, UPDATE)
    return (
        F.when(acc["k"] < 0, x)
        .when(x["k"] == CREATE, x)
        .when(x["k"] == DELETE, x)
        .when((x["k"] == UPDATE) & pending_cu, patched)
        .when(x["k"] == UPDATE, x)
        .when((x["k"] == UNSET) & pending_cu, nulled)
        .when((x["k"] == UNSET) & (acc["k"] == DELETE), acc)
        .otherwise(x)
    )


def relation_op_rows(ops: DataFrame) -> DataFrame:
    """Accepted relation ops of ``explode_ops`` as change structs."""
    kind = F.col("kind")
    k = (
        F.when(kind == "CREATE_RELATION", CREATE)
        .when(kind == "UPDATE_RELATION", UPDATE)
        .when(kind == "UNSET_RELATION_FIELDS", UNSET)
        .otherwise(DELETE)
    )
    unset = F.coalesce(F.col("unset_fields"), F.array().cast("array<string>"))
    flags = {h: (kind == "UNSET_RELATION_FIELDS") & F.array_contains(unset, n) for h, n in zip(HINTS, UNSET_NAMES)}
    create_or_update = kind.isin("CREATE_RELATION", "UPDATE_RELATION")
    hints = {h: F.when(create_or_update, F.col(h)) for h in HINTS}
    core = {c: F.when(kind == "CREATE_RELATION", F.col(c)) for c in CORE}
    return ops.where(F.col("reject_reason").isNull() & kind.isin(*RELATION_KINDS)).select(
        "block_number", "log_index", "block_time", "space_id", "id",
        F.struct(F.col("op_index").alias("op_index"), _change(k, core, hints, flags).alias("c")).alias("e"),
    )


def squash_relation_ops(ops: DataFrame) -> DataFrame:
    """Per edit and relation id, the one change that edit's relation ops amount to.

    The group is one edit's ops on one id, so it is bounded by the edit.
    Rows are repartitioned by (id, block) first so that the per-block
    composition of ``build_relations`` reuses this shuffle.  Landed copies of
    an edit give equal op structs and are dropped by ``array_distinct``.
    """
    rows = relation_op_rows(ops).repartition("id", "block_number")
    zero = _change(F.lit(-1), {c: _null("string") for c in CORE}, {h: _null(_HINT_TYPES[h]) for h in HINTS}, {h: F.lit(False) for h in HINTS})
    g = rows.groupBy("id", "block_number", "log_index").agg(
        F.first("space_id").alias("space_id"),
        F.first("block_time").alias("block_time"),
        F.array_sort(F.array_distinct(F.collect_list("e"))).alias("es"),
    )
    squashed = F.aggregate(F.transform("es", lambda e: e["c"]), zero, _squash_step)
    return g.select(
        "block_number", "log_index", "block_time", "space_id", "id", squashed.alias("c"),
    ).select(
        "block_number", "log_index", "block_time", "space_id", "id",
        F.element_at(F.array(*[F.lit(n) for n in CHANGE_NAMES]), F.col("c.k") + 1).alias("change"),
        *[F.col(f"c.{c}").alias(c) for c in CORE],
        *[F.col(f"c.{h}").alias(h) for h in HINTS],
        F.filter(
            F.array(*[F.when(F.col(f"c.u_{h}"), F.lit(n)) for h, n in zip(HINTS, UNSET_NAMES)]),
            lambda x: x.isNotNull(),
        ).alias("unset_fields"),
    )


# ---------------------------------------------------------------- cross-edit fold

STATE_TYPE = T.StructType(
    [T.StructField("alive", T.BooleanType()), T.StructField("owner", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CORE]
    + [T.StructField(h, T.BooleanType() if h == "verified" else T.StringType()) for h in HINTS]
)
KILLS_TYPE = T.MapType(T.StringType(), STATE_TYPE)


def _state(alive: Column, owner: Column, core: dict, hints: dict) -> Column:
    return F.struct(
        alive.cast("boolean").alias("alive"), owner.cast("string").alias("owner"),
        *[core[c].cast("string").alias(c) for c in CORE],
        *[hints[h].cast(_HINT_TYPES[h]).alias(h) for h in HINTS],
    )


def _dead() -> Column:
    return _state(F.lit(False), _null("string"), {c: _null("string") for c in CORE}, {h: _null(_HINT_TYPES[h]) for h in HINTS})


def _summary(h_set: dict, h_val: dict, d: Column, kills: Column) -> Column:
    h = F.struct(
        *[h_set[x].cast("boolean").alias(f"{x}_set") for x in HINTS],
        *[h_val[x].cast(_HINT_TYPES[x]).alias(x) for x in HINTS],
    )
    return F.struct(h.alias("h"), d.alias("d"), kills.cast(KILLS_TYPE).alias("kills"))


def _identity() -> Column:
    return _summary({x: F.lit(False) for x in HINTS}, {x: _null(_HINT_TYPES[x]) for x in HINTS}, _dead(), F.create_map())


def change_summary(space_id: Column, c: Column) -> Column:
    """Summary of one squashed change ``c`` made from space ``space_id``."""
    k = c["k"]
    h_set = {
        x: F.when(k == CREATE, True).when(k == UPDATE, c[x].isNotNull()).when(k == UNSET, c[f"u_{x}"]).otherwise(False)
        for x in HINTS
    }
    h_val = {x: F.when(k.isin(CREATE, UPDATE), c[x]) for x in HINTS}
    born = _state(F.lit(True), space_id, {x: c[x] for x in CORE}, {x: c[x] for x in HINTS})
    d = F.when(k == CREATE, born).otherwise(_dead())
    kills = F.when(k == DELETE, F.create_map(space_id, _dead())).otherwise(F.create_map().cast(KILLS_TYPE))
    return _summary(h_set, h_val, d, kills)


def apply_summary(s: Column, st: Column) -> Column:
    """The row a run of changes with summary ``s`` leaves, given input state ``st``."""
    h = s["h"]
    stays = _state(
        F.lit(True), st["owner"], {x: st[x] for x in CORE},
        {x: F.when(h[f"{x}_set"], h[x]).otherwise(st[x]) for x in HINTS},
    )
    return (
        F.when(~F.coalesce(st["alive"], F.lit(False)), s["d"])
        .when(F.map_contains_key(s["kills"], st["owner"]), F.element_at(s["kills"], st["owner"]))
        .otherwise(stays)
    )


def compose(a: Column, b: Column) -> Column:
    """Summary of run ``a`` followed by run ``b``."""
    ha, hb = a["h"], b["h"]
    h_set = {x: ha[f"{x}_set"] | hb[f"{x}_set"] for x in HINTS}
    h_val = {x: F.when(hb[f"{x}_set"], hb[x]).otherwise(ha[x]) for x in HINTS}
    d = apply_summary(b, a["d"])
    kills = F.map_concat(
        F.transform_values(a["kills"], lambda _k, v: apply_summary(b, v)),
        F.map_filter(b["kills"], lambda k, _v: ~F.map_contains_key(a["kills"], k)),
    )
    return _summary(h_set, h_val, d, kills)


def _by_position(left: Column, right: Column) -> Column:
    return (
        F.when(left["b"] < right["b"], -1).when(left["b"] > right["b"], 1)
        .when(left["l"] < right["l"], -1).when(left["l"] > right["l"], 1).otherwise(0)
    )


def _compose_groups(runs: DataFrame, *keys: Column) -> DataFrame:
    """Compose the runs of each group in chain order; output (id, block_number, log_index, s)."""
    g = runs.groupBy(*keys).agg(
        F.min(F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"))).alias("first"),
        F.collect_list(F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"), F.col("s").alias("s"))).alias("runs"),
    )
    folded = F.aggregate(F.array_sort("runs", _by_position), _identity(), lambda acc, e: compose(acc, e["s"]))
    # Most groups hold one run, which is its own composition.
    folded = F.when(F.size("runs") == 1, F.col("runs")[0]["s"]).otherwise(folded)
    return g.select(
        "id", F.col("first.b").alias("block_number"), F.col("first.l").alias("log_index"), folded.alias("s"),
    )


def summarize_relation_changes(changes: DataFrame, bucket_blocks: tuple = (4096,)) -> DataFrame:
    """One summary per relation id over all its squashed changes, in chain order.

    ``changes`` is the output of ``squash_relation_ops``.  Composition runs per
    (id, block), then per (id, block // w) for each width in ``bucket_blocks``,
    then per id.
    """
    change = F.col("change")
    k = F.when(change == "CREATE", CREATE).when(change == "UPDATE", UPDATE).when(change == "UNSET", UNSET).otherwise(DELETE)
    unset = F.coalesce(F.col("unset_fields"), F.array().cast("array<string>"))
    c = F.struct(
        k.alias("k"),
        *[F.col(x) for x in CORE],
        *[F.col(x) for x in HINTS],
        *[F.array_contains(unset, n).alias(f"u_{x}") for x, n in zip(HINTS, UNSET_NAMES)],
    )
    runs = changes.select("id", "block_number", "log_index", change_summary(F.col("space_id"), c).alias("s"))
    level = _compose_groups(runs, F.col("id"), F.col("block_number"))
    for width in bucket_blocks:
        level = _compose_groups(level, F.col("id"), F.floor(F.col("block_number") / F.lit(width)).alias("bucket"))
    return _compose_groups(level, F.col("id")).select("id", "s")


RELATION_COLUMNS = ("id", "entity_id", "type_id", "from_entity_id", "from_space_id", "from_version_id",
                    "to_entity_id", "to_space_id", "to_version_id", "position", "space_id", "verified")


def _relation_row(st: Column) -> list:
    return [
        st["entity_id"].alias("entity_id"), st["type_id"].alias("type_id"), st["from_entity_id"].alias("from_entity_id"),
        st["from_space_id"].alias("from_space_id"), st["from_version_id"].alias("from_version_id"),
        st["to_entity_id"].alias("to_entity_id"), st["to_space_id"].alias("to_space_id"),
        st["to_version_id"].alias("to_version_id"), st["position"].alias("position"),
        st["owner"].alias("space_id"), st["verified"].alias("verified"),
    ]


def build_relations(changes: DataFrame, current: DataFrame | None = None, bucket_blocks: tuple = (4096,)) -> DataFrame:
    """Relation table after applying ``changes`` (squashed, any number of edits) in chain order.

    ``current`` is an existing relation table to start from; rows whose id has
    no change pass through unchanged.
    """
    summaries = summarize_relation_changes(changes, bucket_blocks)
    if current is None:
        out = summaries.select("id", F.col("s.d").alias("st"))
    else:
        cur = current.select(
            F.col("id").alias("cid"),
            _state(F.lit(True), F.col("space_id"), {c: F.col(c) for c in CORE}, {h: F.col(h) for h in HINTS}).alias("cur"),
        )
        j = summaries.join(cur, summaries["id"] == cur["cid"], "full_outer")
        st = F.when(F.col("s").isNull(), F.col("cur")).otherwise(apply_summary(F.col("s"), F.coalesce(F.col("cur"), _dead())))
        out = j.select(F.coalesce(F.col("id"), F.col("cid")).alias("id"), st.alias("st"))
    # A generated row is computed once; a filter and a projection would each fold the whole history again, for every column.
    live = F.filter(F.array("st"), lambda st: st["alive"])
    return out.select("id", F.inline(F.transform(live, lambda st: F.struct(*_relation_row(st)))))
