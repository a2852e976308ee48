"""Linking of tool calls and their results in chat data.

An assistant message may hold JSON ``{"tool_calls": [{"id", "name",
"arguments"}]}``, a tool message ``{"tool_call_id", "content"}``.  Calls and
results are joined by conversation and identifier.  An argument
``{"$result": "<id>"}`` stands for another call's result, so each call gets a
``step``: 0 without such arguments, else one more than the latest call it
needs.  Sorted by ``step`` and ``turn``, a conversation runs in dependency
order.  Arguments are checked against the tool's declared parameters, and call
and result become one canonical JSON object: sorted keys, no spaces.

What is wrong with a link is listed in ``problems`` and nothing is left out:
``repeated_id`` (the earliest call or result with an identifier counts),
``no_result``, ``no_call``, ``result_before_call``, ``invalid_arguments``,
``unknown_tool``, ``missing <name>``, ``unexpected <name>``, ``type <name>``
and ``unresolved`` (needs a call that is missing or, in the end, itself; its
step is null).  Other messages, null texts, texts that aren't such JSON and
calls without an identifier give no rows.  Everything is built-in SQL; a
conversation of any length is spread over tasks by identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kadry.session import cut_lineage

#: Declared parameters by tool: name, JSON type and whether a call must have it.
Tools = dict[str, dict[str, tuple[str, bool]]]

_CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: variant>>>"
_RESULT = "struct<tool_call_id: string, content: string>"
#: Spark's names of the JSON types.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def _parameter_problems(tools: Tools) -> Column:
    """Problems of the arguments in ``_values`` by tool ``name``."""
    problems = F.array(F.lit("unknown_tool"))
    for tool, parameters in tools.items():
        checks = []
        for name, (kind, required) in parameters.items():
            value = F.expr("_values")[name]
            wrong = ~F.schema_of_variant(value).rlike(f"^({_TYPES[kind]})$") & ~F.to_json(value).startswith('{"$result":')
            checks.append(F.when(value.isNull(), F.lit(f"missing {name}") if required else None).when(wrong, F.lit(f"type {name}")))
        known = F.array(*map(F.lit, parameters)) if parameters else F.array().cast("array<string>")
        others = F.transform(F.array_except(F.map_keys("_values"), known), lambda name: F.concat(F.lit("unexpected "), name))
        problems = F.when(F.col("name") == tool, F.concat(F.array(*checks).cast("array<string>"), others)).otherwise(problems)
    return F.when(F.col("_values").isNull(), F.array(F.lit("invalid_arguments"))).otherwise(problems)


def _steps(calls: DataFrame) -> DataFrame:
    """``step`` of every call that can be ordered: round ``n`` settles the calls
    whose needs were all settled before."""
    calls = cut_lineage(calls.select("conv_id", "id", F.array_distinct("needs").alias("needs")))
    settled = calls.where(F.size("needs") == 0).select("conv_id", "id", F.lit(0).alias("step"))
    last, step = settled, 0
    open_ = cut_lineage(calls.where(F.size("needs") > 0).select("conv_id", "id", F.explode("needs").alias("need")))
    while not open_.isEmpty():
        step += 1
        met = last.select("conv_id", F.col("id").alias("need"), F.lit(True).alias("met"))
        left = open_.join(met, ["conv_id", "need"], "left")
        counts = left.groupBy("conv_id", "id").agg(F.count_if(F.col("met").isNull()).alias("unmet"))
        last = cut_lineage(counts.where("unmet = 0").select("conv_id", "id", F.lit(step).alias("step")))
        if last.isEmpty():
            break
        settled = settled.union(last)
        open_ = cut_lineage(left.where("met is null").select("conv_id", "id", "need"))
    return settled


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """One row per tool call or unclaimed result of ``messages`` (``conv_id``,
    ``turn``, ``role``, ``text``): ``conv_id``, ``call_id``, ``turn``,
    ``result_turn``, ``step``, ``problems`` and ``message``."""
    said = messages.select(F.coalesce("conv_id", F.lit(-1)).alias("conv_id"), "turn", "role", "text")
    calls = said.where("role = 'assistant' and text like '%tool_calls%'").select(
        "conv_id", "turn", F.inline(F.from_json("text", _CALLS)["tool_calls"])
    )
    calls = calls.where("id is not null").withColumn("arguments", F.to_json("arguments"))
    calls = calls.groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "name", "arguments")).alias("call"), (F.count("*") > 1).alias("call_repeats")
    )
    results = said.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", _RESULT).alias("r"))
    results = results.where("r.tool_call_id is not null").groupBy("conv_id", F.col("r.tool_call_id").alias("id")).agg(
        F.min(F.struct("turn", "r.content")).alias("result"), (F.count("*") > 1).alias("result_repeats")
    )
    needs = F.regexp_extract_all(F.coalesce("call.arguments", F.lit("")), F.lit(r'\{"\$result":"([^"]+)"\}'), 1)
    steps = _steps(calls.select("conv_id", "id", needs.alias("needs")))
    linked = calls.join(steps, ["conv_id", "id"], "left").join(results, ["conv_id", "id"], "full")
    linked = linked.withColumns({"name": F.col("call.name"), "_json": F.try_parse_json("call.arguments")})
    linked = linked.withColumn("_values", F.expr("try_cast(_json as map<string, variant>)"))
    called = F.col("call").isNotNull()
    problems = F.concat(
        F.array(
            F.when(F.col("call_repeats") | F.col("result_repeats"), "repeated_id"),
            F.when(~called, "no_call"),
            F.when(F.col("result").isNull(), "no_result"),
            F.when(F.col("result.turn") < F.col("call.turn"), "result_before_call"),
            F.when(called & F.col("step").isNull(), "unresolved"),
        ),
        F.when(called, _parameter_problems(tools)).otherwise(F.array().cast("array<string>")),
    )
    message = F.struct(
        F.col("_json").alias("arguments"), F.col("id"), F.col("name"), F.col("result.content").alias("result")
    )
    return linked.select(
        "conv_id",
        F.col("id").alias("call_id"),
        F.col("call.turn").alias("turn"),
        F.col("result.turn").alias("result_turn"),
        "step",
        F.array_compact(problems).alias("problems"),
        F.to_json(message).alias("message"),
    )
