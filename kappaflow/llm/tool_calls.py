"""Tool calls of chats: linked with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kappaflow.llm.blocks import with_ids
from kappaflow.session import stage

#: Parameters of each tool: name, Spark type, whether it is required.
Tools = dict[str, list[tuple[str, str, bool]]]


def _json_entry(name: str, value: str) -> Column:
    """One entry of a JSON object, without the braces; null if the value is."""
    text = F.to_json(F.struct(F.col(value).alias(name)))
    return F.when(F.col(value).isNotNull(), F.substr(text, F.lit(2), F.length(text) - 2))


def _kind(json: Column) -> Column:
    """Type of a parsed JSON value; all numbers are alike."""
    return F.regexp_replace(F.schema_of_variant(json), r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)", "NUMBER")


def validated(calls: DataFrame, tools: Tools) -> DataFrame:
    """Add ``problem`` (null if the arguments fit the tool) and ``canonical`` (arguments by name, without blanks).

    Arguments must be one JSON object and nothing else, in which no key occurs twice. A value must have its parameter's
    type as it stands: a number is no string, a string no number, and null is neither.
    Problems, the first that holds: unknown tool, not an object, missing: name, unknown: name, type: name.
    """
    problem, canonical = F.lit("unknown tool"), F.lit(None).cast("string")
    # In brackets, text after the object is an error or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("arguments"), F.lit("]"))).cast("array<variant>")
    one = F.when((F.size(parsed) == 1) & F.schema_of_variant(F.get(parsed, F.lit(0))).startswith("OBJECT"), F.get(parsed, F.lit(0)))
    given = F.col("given")
    for tool, parameters in tools.items():
        parameters = sorted(parameters)
        typed = F.from_json("arguments", ", ".join(f"`{name}` {kind}" for name, kind, _ in parameters))
        again = F.try_parse_json(F.to_json(typed)).cast("map<string, variant>")
        keys = F.map_keys(given)
        missing = F.array_except(F.array(*(F.lit(name) for name, _, needed in parameters if needed)).cast("array<string>"), keys)
        unknown = F.array_except(keys, F.array(*(F.lit(name) for name, _, _ in parameters)).cast("array<string>"))
        wrong = F.filter(F.array(*(F.when(F.array_contains(keys, name) & ~_kind(given[name]).eqNullSafe(_kind(again[name])), F.lit(name))
                                   for name, _, _ in parameters)).cast("array<string>"), lambda x: x.isNotNull())
        found = (F.when(given.isNull(), "not an object")
                 .when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.try_element_at(missing, F.lit(1))))
                 .when(F.size(unknown) > 0, F.concat(F.lit("unknown: "), F.try_element_at(unknown, F.lit(1))))
                 .when(F.size(wrong) > 0, F.concat(F.lit("type: "), F.try_element_at(wrong, F.lit(1)))))
        problem = F.when(F.col("tool") == tool, found).otherwise(problem)
        canonical = F.when(F.col("tool") == tool, F.to_json(typed)).otherwise(canonical)
    out = calls.withColumn("given", one.cast("map<string, variant>")).withColumn("problem", problem)
    return out.withColumn("canonical", F.when(F.col("problem").isNull(), canonical)).drop("given")


def levels(calls: DataFrame) -> DataFrame:
    """Number of calls that must end before each call: ``conv_id``, ``call_id`` and ``level``.

    ``after`` names the call whose result a call uses. Every round doubles the distance that
    each call looks back, so a chain of n calls takes log n joins. A call that waits for itself,
    directly or not, has no level (null). A call after an unknown one starts a chain.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("found"))
    now = stage(calls.join(known, ["conv_id", "after"], "left")
                .select("conv_id", "call_id", F.when(F.col("found"), F.col("after")).alias("back"), F.col("found").cast("long").alias("level"))
                .fillna(0, ["level"]))
    done = None
    for _ in range(now.count().bit_length() + 1):
        waiting, ended = now.where("back is not null"), now.where("back is null")
        if waiting.isEmpty():
            break
        done = ended if done is None else done.union(ended)
        earlier = waiting.union(done).select(
            "conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more"))
        now = stage(waiting.join(earlier, ["conv_id", "back"])
                    .select("conv_id", "call_id", F.col("further").alias("back"), (F.col("level") + F.col("more")).alias("level")))
    last = now.withColumn("level", F.when(F.col("back").isNull(), F.col("level")))
    return (last if done is None else last.union(done)).drop("back")


def linked_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """Link every tool call with its result and write both as one canonical JSON line.

    ``messages`` needs ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments`` and ``after``.
    Rows of role ``assistant`` with a ``call_id`` are calls, rows of role ``tool`` are results; others, and
    rows without ``conv_id`` or ``call_id``, are no part of this. Of several calls or results with one identifier,
    the earliest is linked (ties: smallest values), found before any row travels. Every other one that differs
    from it gets a row of its own, with the problem ``repeated call`` or ``repeated result`` and without a level.

    Returns ``conv_id``, ``call_id``, ``turn``, ``result_turn``, ``level`` (read a chat by level, then turn),
    ``problem`` and ``line``. Problems beside those of the arguments: no call, no result, early result, cycle,
    repeated call, repeated result.
    """
    rows = messages.where("conv_id is not null and call_id is not null")

    def parted(role: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        """The earliest row of each identifier, and the others that differ from it."""
        own, key = rows.where(F.col("role") == role), F.xxhash64("conv_id", "call_id").alias("key")
        first = stage(own.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *columns)).alias("row"), F.count("*").alias("n"))
                      .select("conv_id", "call_id", "row.*", "n"))
        several = first.where("n > 1")
        again = with_ids(own.select("conv_id", "call_id", "turn", *columns, key), several.select(key).distinct(), "key", "left_semi")
        return first.drop("n"), again.drop("key").subtract(first.drop("n"))

    calls, more_calls = parted("assistant", "tool", "arguments", "after")
    renamed = {"turn": "result_turn", "text": "result"}
    results, more_results = (x.withColumnsRenamed(renamed) for x in parted("tool", "text"))
    repeated = (validated(more_calls, tools).withColumn("repeated", F.lit("repeated call"))
                .unionByName(more_results.withColumn("repeated", F.lit("repeated result")), allowMissingColumns=True))
    linked = (validated(calls, tools).withColumn("called", F.lit(True)).join(levels(calls), ["conv_id", "call_id"])
              .join(results.withColumn("answered", F.lit(True)), ["conv_id", "call_id"], "full")
              .unionByName(repeated, allowMissingColumns=True))
    problem = (F.when(F.col("repeated").isNotNull(), F.col("repeated")).when(F.col("called").isNull(), "no call").when(F.col("problem").isNotNull(), F.col("problem"))
               .when(F.col("level").isNull(), "cycle").when(F.col("answered").isNull(), "no result")
               .when(F.col("result_turn") <= F.col("turn"), "early result"))
    arguments = F.concat(F.lit('"arguments":'), F.col("canonical"))
    line = F.concat(F.lit("{"), F.concat_ws(",", arguments, _json_entry("id", "call_id"), _json_entry("name", "tool"),
                                            _json_entry("result", "result")), F.lit("}"))
    return linked.select("conv_id", "call_id", "turn", "result_turn", "level", problem.alias("problem"), line.alias("line"))
