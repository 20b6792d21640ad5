"""Link tool calls in conversations to their results, order and validate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.session import materialize

KEY = ["conv_id", "call_id"]


def call_depths(calls: DataFrame, uses: DataFrame | None = None) -> DataFrame:
    """The longest chain of calls that each call builds on, as (conv_id, call_id, depth).

    ``after`` names a call that a call builds on; ``uses`` adds more as rows of
    (conv_id, call_id, after).  A ring of calls, and what builds on it, has a null
    depth.  Every round doubles how far each call has looked back along single
    predecessors, so long chains take few rounds.  Calls with several
    predecessors end these chains and are ordered after them, one level of
    such calls a round.
    """
    edges = calls.select(*KEY, "after")
    if uses is not None:
        edges = edges.union(uses.select(*KEY, "after")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    edges = edges.join(known, ["conv_id", "after"], "left_semi").select(*KEY, "after")
    back = edges.groupBy(*KEY).agg(F.min("after").alias("back"), F.count("*").alias("number"))
    one = F.col("number") == 1
    reached = materialize(
        calls.select(*KEY).join(back, KEY, "left")
        .select(*KEY, F.coalesce(F.col("number") > 1, F.lit(False)).alias("several"), F.when(one, F.col("back")).alias("back"),
                F.when(one, None).otherwise(F.col("call_id")).alias("root"),
                F.when(one, 1).otherwise(0).cast("long").alias("depth")), "call-depths")
    left = None
    while True:
        number = reached.where("back is not null").count()
        if number in (0, left):
            break
        left = number
        before = reached.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                                F.col("root").alias("found"), F.col("depth").alias("more"))
        reached = materialize(
            reached.join(before, ["conv_id", "back"], "left")
            .select(*KEY, "several", F.col("further").alias("back"), F.coalesce("root", "found").alias("root"),
                    (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
    if uses is None:
        return reached.select(*KEY, F.when(F.col("root").isNotNull(), F.col("depth")).alias("depth"))

    # From each call with several predecessors to the ends of the chains it builds on.
    ends = reached.select("conv_id", F.col("call_id").alias("after"), "root", (F.col("depth") + 1).alias("steps"))
    joints = materialize(edges.join(reached.where("several").select(*KEY), KEY).join(ends, ["conv_id", "after"])
                         .groupBy(*KEY, "root").agg(F.max("steps").alias("steps")), "call-joints")
    starts = reached.where("root = call_id and not several").select("conv_id", "root", F.lit(0).cast("long").alias("level"))
    levels, settled = starts, 0
    while True:
        ready = materialize(
            joints.join(levels, ["conv_id", "root"], "left").groupBy(*KEY)
            .agg(F.max(F.col("level") + F.col("steps")).alias("level"), F.count_if(F.col("level").isNull()).alias("open"))
            .where("open = 0").select("conv_id", F.col("call_id").alias("root"), "level"), "call-levels")
        levels = starts.union(ready)
        number = ready.count()
        if number == settled:
            break
        settled = number
    return reached.join(levels, ["conv_id", "root"], "left").select(*KEY, (F.col("depth") + F.col("level")).alias("depth"))


def _type_of(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BIGINT", "integer").when(kind.rlike("^(DOUBLE|DECIMAL|FLOAT)"), "number")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "VOID", "null").otherwise(F.lower(kind)))


def argument_errors(arguments: Column, params: Column) -> Column:
    """What is wrong with a variant of arguments under ``params`` (name, type, required), as sorted texts."""
    fields = F.when(_type_of(arguments) == "object", arguments.cast("map<string,variant>"))
    names = F.map_keys(fields)
    missing = F.transform(F.filter(params, lambda p: p["required"] & ~F.array_contains(names, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))

    def wrong(p: Column) -> Column:
        kind = _type_of(fields[p["name"]])
        return (F.array_contains(names, p["name"]) & (kind != p["type"])
                & ~((kind == "integer") & (p["type"] == "number")))

    mistyped = F.transform(F.filter(params, wrong), lambda p: F.concat(F.lit("wrong type "), p["name"]))
    unknown = F.transform(F.array_except(names, F.transform(params, lambda p: p["name"])),
                          lambda n: F.concat(F.lit("unknown "), n))
    return (F.when(arguments.isNull(), F.array(F.lit("arguments are not JSON")))
            .when(fields.isNull(), F.array(F.lit("arguments are not an object")))
            .when(params.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(F.concat(missing, mistyped, unknown))))


def _by_identifier(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The first row of each identifier with their number, and every other row with why it is not linked.

    Equal rows are counted, not numbered, so it does not matter which of them is the first.
    """
    rows = rows.select(*KEY, F.struct(*columns).alias("row"))
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    named = rows.where(has_key)
    first = named.groupBy(*KEY).agg(F.min("row").alias("row"), F.count("*").alias("number"))
    repeated = materialize(named.groupBy(*KEY).count().where("count > 1").select(*KEY), "repeated-identifiers")
    alike = named.join(repeated, KEY).groupBy(*KEY, "row").count()
    least = alike.groupBy(*KEY).agg(F.min("row").alias("least"))
    others = (F.col("count") - (F.col("row") == F.col("least")).cast("int")).cast("int")
    return first, (alike.join(least, KEY).select(*KEY, "row", F.explode(F.array_repeat(F.lit(True), others)).alias("named"))
                   .union(rows.where(~has_key).select(*KEY, "row", F.lit(False))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, uses: DataFrame | None = None) -> DataFrame:
    """Join calls to results by identifier, order and validate them, and write canonical JSON.

    ``calls`` has ``conv_id``, ``position``, ``call_id``, ``after`` (the call
    it builds on, or null), ``tool`` and ``arguments`` (JSON text); ``results``
    has ``conv_id``, ``position``, ``call_id`` and ``content``; ``schemas`` has
    ``tool``, ``name``, ``type`` (a JSON type) and ``required``.  A call that builds
    on several others names the rest in ``uses``, as rows of ``conv_id``,
    ``call_id`` and ``after``; rows that name an unknown call are ignored.

    Returns ``conv_id``, ``call_id``, ``depth``, ``position``, ``tool``,
    ``arguments``, ``result``, ``errors`` and ``message`` for each identifier.
    Within a conversation, depth and then position order every call after
    those it builds on; a ring of calls, and calls that build on it, have no depth.  ``message`` is the call
    with its result as JSON with sorted keys and no blanks.

    Of calls or results with one identifier the first by position is linked,
    with the repetition as an error.  Each of the others is a row of its own
    with the further error "not linked", and each row without an identifier is
    one with the error "no identifier"; these have no depth.  Calls without a
    result and results without a call are kept and reported.  Other columns
    are ignored.
    """
    calls, other_calls = _by_identifier(calls, "position", "after", "tool", "arguments")
    results, other_results = _by_identifier(results, "position", "content")
    calls = calls.select(*KEY, "row.*", F.col("number").alias("n_calls"))
    results = results.select(*KEY, F.col("row").alias("answer"), F.col("number").alias("n_results"))
    checks = [(F.col("n_calls").isNull(), "no call"), (F.col("n_results").isNull(), "no result"),
              (F.col("n_calls") > 1, "repeated call"), (F.col("n_results") > 1, "repeated result"),
              (F.col("n_calls").isNotNull() & F.col("depth").isNull(), "ring of calls"),
              (F.col("answer.position") < F.col("position"), "result before call")]
    linked = calls.join(call_depths(calls, uses), KEY).join(results, KEY, "full").select(
        *KEY, "depth", "position", "tool", "arguments", "answer", F.col("n_calls").isNotNull().alias("called"),
        F.array_compact(F.array(*[F.when(test, F.lit(name)) for test, name in checks])).alias("faults"))

    def faults(kind: str) -> Column:
        return (F.when(F.col("named"), F.array(F.lit(f"repeated {kind}"), F.lit("not linked")))
                .otherwise(F.array(F.lit("no identifier"))).alias("faults"))

    rows = (linked
            .unionByName(other_calls.select(*KEY, "row.position", "row.tool", "row.arguments", F.lit(True).alias("called"),
                                            faults("call")), allowMissingColumns=True)
            .unionByName(other_results.select(*KEY, F.col("row").alias("answer"), F.lit(False).alias("called"),
                                              faults("result")), allowMissingColumns=True))
    params = schemas.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct(
        "name", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("params"))
    rows = rows.join(params, "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    errors = F.concat("faults", F.when(F.col("called"), argument_errors(F.col("parsed"), F.col("params")))
                      .otherwise(F.array().cast("array<string>")))
    message = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                       F.col("answer.content").alias("result"))
    return rows.select(*KEY, "depth", F.coalesce("position", "answer.position").alias("position"), "tool",
                       F.to_json("parsed").alias("arguments"), F.col("answer.content").alias("result"),
                       errors.alias("errors"), F.to_json(message).alias("message"))
