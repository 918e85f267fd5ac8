"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with each request produces several snapshots of the same
conversation (one turn, three turns, five turns). Training on all of them overweights early turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import floor_div
from rowtide.operators.joins import lookup_join
from rowtide.operators.sliced_window import (
    SlicedWindow,
    running_sum,
    aggregate_over_key,
)
from rowtide.storage.scratch import ScratchSpace, stored

UNKNOWN_ROLE = "unknown"

_PREFIX_HASH_COLUMNS = ("prefix_0", "prefix_1")
_PREFIX_KEY = ["position", *_PREFIX_HASH_COLUMNS]
_TURN_KEY = ["conv_id", "turn", "digest"]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Conversations are
    compared by their sequence of roles and texts, regardless of turn numbering. Among duplicates,
    the one with the smallest id is kept.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. Each span holds the
    zero-based ``start`` and ``end`` character offsets of a message from the trained role, including
    its closing delimiter. A part has at most ``turns_per_part`` turns, regardless of numbering. A
    typical conversation is a single row (part 0); longer ones are split into consecutive parts.

    Null roles default to ``unknown``, null texts to empty and null turn numbers to 0. Rows are
    deduplicated. Distinct turns with the same number are all kept, ordered by digest. Rows with a
    null ``conv_id`` are dropped. Empty input gives an empty result. Other columns are ignored.
    """
    turns = _normalize_turns(turns)
    with ScratchSpace(turns.sparkSession) as scratch:
        prefixes = _add_prefix_hashes(turns.select(_TURN_KEY), turns_per_part, scratch)
        maximal_parts = stored(_find_maximal_parts(prefixes))
        overflow_turns = stored(prefixes.filter("part > 0").select(*_TURN_KEY, "part"))
    with_part = lookup_join(turns, overflow_turns, _TURN_KEY).withColumn(
        "part", F.zeroifnull("part")
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    parts = with_part.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return parts.join(maximal_parts, ["conv_id", "part"], "left_semi").select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_loss_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    normalized = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.zeroifnull(F.col("turn").cast("long")).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    return normalized.withColumn(
        "digest", F.unhex(F.sha2(content, 256)).substr(1, _DIGEST_BYTES)
    )


def _add_prefix_hashes(
    turns: DataFrame, turns_per_part: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each turn's ``position``, ``part`` and the hash of the prefix ending at that turn.

    The prefix hash is a pair of running sums over 64-bit hashes of each turn and its position.
    Sums can be computed per slice, so no task has to hold an entire conversation.
    """
    window = SlicedWindow(["conv_id"], ["turn", "digest"], scratch=scratch)
    rolling_hashes = {
        name: running_sum(
            F.xxhash64(F.lit(name), "position", "digest").cast("decimal(19,0)")
        )
        for name in _PREFIX_HASH_COLUMNS
    }
    numbered = window.annotate(
        turns.distinct(),
        position=running_sum(F.lit(1)),
        length=aggregate_over_key(F.sum, F.lit(1)),
    )
    part = floor_div(F.col("position") - 1, turns_per_part).alias("part")
    hashed = window.annotate(numbered, **rolling_hashes)
    return scratch.save(hashed.select(*_TURN_KEY, part, "length", *_PREFIX_KEY))


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of distinct conversations whose full hash matches no proper prefix hash."""
    by_full_hash = prefixes.filter("position = length").groupBy(_PREFIX_KEY)
    proper_prefixes = (
        prefixes.filter("position < length").select(_PREFIX_KEY).distinct()
    )
    maximal = by_full_hash.agg(F.min("conv_id").alias("conv_id")).join(
        proper_prefixes, _PREFIX_KEY, "left_anti"
    )
    parts = prefixes.select("conv_id", "part").distinct()
    return lookup_join(parts, maximal.select("conv_id"), ["conv_id"], "left_semi")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_header(turn, template), turn["text"], F.lit(template.after_text)
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.after_text)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_state = F.struct(F.lit(0), F.array())
    initial = empty_state.cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
