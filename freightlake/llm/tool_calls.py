"""Tool calls of conversations: linked to their results, ordered, validated and written as canonical JSON.

Every step is a DataFrame expression or a join; Spark splits hot keys of joins.

* A call and its result share conversation and identifier. Of repeated calls or
  results with one identifier the earliest turn counts, then the least text.
  A call without a result stays, and so does a result without a call. Rows
  without a conversation or an identifier link to nothing and are left out.
* A call may name calls whose results it uses. Its ``step`` is 1 more than the
  highest step among them, so ordering by step, turn and identifier is a
  topological order. Calls on a cycle, or behind one, have no step. Names of
  calls that do not exist are ignored.
* Arguments are a JSON object. They are valid if they have each required
  parameter of the tool's schema, no other parameters, and the right types.
  Text that is no JSON object, or a tool without a schema, is invalid.
* Canonical JSON has no white space between tokens and sorted keys at all depths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.llm.tables import saved

KEY = ["conv_id", "call_id"]
#: How types of parsed JSON values begin, by the type names of tool schemas.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL|FLOAT)", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def _earliest(rows: DataFrame, text: str) -> DataFrame:
    """One row per conversation and identifier."""
    rest = [c for c in rows.columns if c not in (*KEY, "turn", text)]
    rows = rows.filter("conv_id is not null and call_id is not null")
    return rows.groupBy(*KEY).agg(F.min(F.struct("turn", text, *rest)).alias("row")).select(*KEY, "row.*")


def steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step for rows with an array ``uses`` of call identifiers."""
    known = calls.select(*KEY)
    needs = calls.select(*KEY, F.explode(F.array_distinct("uses")).alias("need"))
    needs = saved(needs.join(known.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]), "call-needs")
    waiting = needs.select(*KEY).distinct()
    done = saved(known.join(waiting, KEY, "left_anti").withColumn("step", F.lit(1)), "call-steps")
    now, out, step = done, done, 1
    while not now.isEmpty():
        step += 1
        met = now.select("conv_id", F.col("call_id").alias("need"), F.lit(1).alias("met"))
        left = needs.join(met, ["conv_id", "need"], "left")
        open_calls = left.filter("met is null").select(*KEY).distinct()
        now = saved(left.filter("met = 1").select(*KEY).distinct().join(open_calls, KEY, "left_anti").withColumn("step", F.lit(step)), "call-steps")
        needs = saved(left.filter("met is null").select(*needs.columns), "call-needs")
        out = out.union(now)
    return out


def argument_errors(arguments: Column, schema: Column) -> Column:
    """Array of what is wrong with parsed arguments under a schema of (name, type, required)."""
    given = arguments.cast("map<string,variant>")
    names = F.transform(schema, lambda p: p["name"])
    missing = F.transform(F.filter(schema, lambda p: p["required"] & ~F.map_contains_key(given, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    extra = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k))
    patterns = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    typed = F.filter(schema, lambda p: F.map_contains_key(given, p["name"]) & ~F.coalesce(
        F.regexp_like(F.schema_of_variant(F.element_at(given, p["name"])), F.concat(F.lit("^"), F.element_at(patterns, p["type"]))), F.lit(False)))
    return F.concat(missing, extra, F.transform(typed, lambda p: F.concat(F.lit("type of "), p["name"])))


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per identifier with step, turn, validity, errors and the canonical JSON of call and result.

    ``calls`` has conv_id, turn, call_id, name, arguments and uses; ``results``
    has conv_id, turn, call_id and content; ``schemas`` has name, parameter,
    type and required.
    """
    calls = saved(_earliest(calls.select(*KEY, "turn", "arguments", "name", "uses"), "arguments"), "calls")
    results = _earliest(results.select(*KEY, "turn", "content"), "content").withColumnRenamed("turn", "result_turn")
    tools = schemas.groupBy("name").agg(F.array_sort(F.collect_set(F.struct(F.col("parameter").alias("name"), "type", "required"))).alias("schema"))
    rows = calls.join(steps(calls), KEY, "left").join(tools, "name", "left").join(results, KEY, "full_outer")
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    errors = (F.when(F.col("turn").isNull(), F.array(F.lit("no call")))
              .when(~is_object, F.array(F.lit("no JSON object")))
              .when(F.col("schema").isNull(), F.array(F.lit("no schema")))
              .otherwise(argument_errors(F.when(is_object, parsed), F.col("schema"))))
    # keys in alphabetical order; the parsed arguments write theirs in order by themselves
    text = F.to_json(F.struct(F.when(is_object, parsed).alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return rows.select(*KEY, "step", "turn", "result_turn", "name", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), text.alias("json"))
