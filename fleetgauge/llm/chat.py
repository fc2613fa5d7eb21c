"""Format conversations as tokenized training sequences.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Role and text are encoded separately as ordinary text, and
the two special tokens are inserted by id, so content cannot produce a special token and no token crosses a loss mask
boundary. Content is also escaped, so that the formatted text is as unambiguous as the ids.
"""

import base64
import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.columns import null_to_empty
from fleetgauge.llm.ordering import with_running_totals
from fleetgauge.llm.tasks import map_rows
from fleetgauge.runtime import broadcast_if_small, checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Standard pre-tokenization pattern for byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Chunk long texts at word boundaries so tokenization is unaffected. Only words longer than a chunk are split.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,8192}(?:\Z|(?<=\S)(?=[ \n]))|.{1,8192}", re.DOTALL
)
_TEMPLATE_CHARS = len(f"{TURN_START}\n{TURN_END}\n")


def escape(text: str) -> str:
    """Escape ``<|`` by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_conversations(
    turns_df: DataFrame,
    ranks_path: str | Path,
    loss_roles: Collection[str] = ("assistant",),
    learn_end_mark: bool = False,
    part_chars: int = 65_536,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``part``, ``is_long``, ``text``, ``token_ids`` and ``loss_mask``. The mask covers the texts of
    ``loss_roles``, plus their end tokens if ``learn_end_mark`` is set. ``ranks_path`` is a tiktoken rank file, read on
    the driver; the special tokens use the two ids after its highest rank. Conversations over ``part_chars`` characters
    are flagged ``is_long`` and split at turn boundaries into rows that separate tasks build. Concatenate those rows in
    ``part`` order to get the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and texts are treated as empty,
    long texts are not truncated, and duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    ranks = _broadcast_token_ranks(turns_df.sparkSession, ranks_path)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        template = _ChatTemplate(ranks.value)
        for key, part_rows in groupby(rows, itemgetter(0, 1, 2)):
            yield *key, *template.assemble(
                (row[3:] for row in part_rows), loss_roles, learn_end_mark
            )

    content_cols = [
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    sorted_df = (
        _assign_parts(turns_df.select("conv_id", "turn", *content_cols), part_chars)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_turn_order())
        .select("conv_id", "part", "is_long", "role", "text")
    )
    schema = "part long, is_long boolean, text string, token_ids array<int>, loss_mask array<boolean>"
    return map_rows(sorted_df, encode_partition, f"{_conv_id_ddl(turns_df)}, {schema}")


def decode_conversations(formatted_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ids and masks into ``turns``, ``loss_text`` and ``formatted_chars`` per ``conv_id`` and ``part``."""
    ranks = _broadcast_token_ranks(formatted_df.sparkSession, ranks_path)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        template = _ChatTemplate(ranks.value)
        return ((*key, *template.parse(ids, mask)) for *key, ids, mask in rows)

    schema = "turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    sequences_df = formatted_df.select(
        "conv_id", "part", "is_long", "token_ids", "loss_mask"
    )
    return map_rows(
        sequences_df,
        decode_partition,
        f"{_conv_id_ddl(formatted_df)}, part long, is_long boolean, {schema}",
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute audit counts and SHA-256 digests per conversation from the output of ``decode_conversations``.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn; ``loss_sha256`` hashes the text selected
    by the loss mask. Short conversations are hashed without a shuffle. Hashing is sequential, so the parts of a long
    conversation are streamed through a single task, one at a time.
    """

    def hash_if_short(text: Column) -> Column:
        return F.when(F.col("is_long"), text).otherwise(F.sha2(text, 256))

    def hash_sorted_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = np.zeros(3, np.int64)
            for _, turns_text, loss_text, *part_counts in parts:
                turns_hash.update(turns_text.encode())
                loss_hash.update(loss_text.encode())
                counts += part_counts
            yield conv_id, turns_hash.hexdigest(), loss_hash.hexdigest(), *counts.tolist()

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    audit_cols = {
        "turns_sha256": hash_if_short(F.array_join(lines, "")),
        "loss_sha256": hash_if_short(F.col("loss_text")),
        "n_turns": F.size("turns").cast("long"),
        "loss_chars": F.length("loss_text").cast("long"),
        "formatted_chars": F.col("formatted_chars"),
    }
    audit_df = checkpoint(
        parts_df.withColumns(audit_cols).select(
            "conv_id", "part", "is_long", *audit_cols
        )
    )
    short_df = audit_df.filter("NOT is_long").select("conv_id", *audit_cols)
    long_df = (
        audit_df.filter("is_long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests_df = short_df.union(
        map_rows(
            long_df.select(short_df.columns), hash_sorted_parts, short_df.schema.toDDL()
        )
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]


def _assign_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Assign each turn to a ``part`` by its start offset. Only long conversations need running totals."""
    turn_chars = F.length("role") + F.length("text") + _TEMPLATE_CHARS
    sizes_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(turn_chars).alias("chars")
    )
    long_ids_df = checkpoint(
        sizes_df.filter(F.col("chars") > part_chars).select("long_id")
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "is_long": F.lit(False)}
    if not (long_count := long_ids_df.count()):
        return turns_df.withColumns(single_part_cols)
    short_df, long_df = (
        turns_df.join(
            broadcast_if_small(long_ids_df, long_count),
            F.col("conv_id").eqNullSafe(F.col("long_id")),
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    offsets_df = with_running_totals(
        long_df, _turn_order(), {"end": turn_chars}, per="conv_id"
    )
    split_df = offsets_df.withColumn(
        "part", F.floor((F.col("end") - turn_chars) / part_chars)
    ).drop("end")
    return short_df.withColumns(single_part_cols).unionByName(
        split_df.withColumn("is_long", F.lit(True))
    )


def _broadcast_token_ranks(spark: SparkSession, path: str | Path) -> Broadcast:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


class _ChatTemplate:
    """Encodes turns as token ids with a loss mask, and decodes them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._start = max(ranks.values()) + 1
        self._end = self._start + 1
        special_tokens = {TURN_START: self._start, TURN_END: self._end}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._newline = self._encoding.encode_single_token("\n")

    def assemble(
        self,
        turns: Iterable[tuple[str, str]],
        loss_roles: Collection[str],
        learn_end_mark: bool,
    ) -> tuple[str, list[int], list[bool]]:
        segments, segment_mask = [], []
        for role, text in turns:
            header = [self._start, *self._encode(quote(role, safe="")), self._newline]
            segments += [
                header,
                self._encode(escape(text)),
                [self._end],
                [self._newline],
            ]
            segment_mask += [
                0,
                role in loss_roles,
                role in loss_roles and learn_end_mark,
                0,
            ]
        ids = list(chain.from_iterable(segments))
        # One prefix sum gives the segment offsets; another expands the mask deltas at those offsets to a token mask.
        offsets = np.cumsum([0, *map(len, segments[:-1])])
        mask_deltas = np.bincount(offsets, np.diff(segment_mask, prepend=0), len(ids))
        return self._encoding.decode(ids), ids, (np.cumsum(mask_deltas) > 0).tolist()

    def parse(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str, int]:
        turns, loss_texts = [], []
        for start, end in zip(
            np.flatnonzero(ids == self._start) + 1,
            np.flatnonzero(ids == self._end),
            strict=True,
        ):
            role, _, text = self._decode(ids[start:end]).partition("\n")
            turns.append((unquote(role), unescape(text)))
        for start, end in np.flatnonzero(
            np.diff(mask & (ids != self._end), prepend=0, append=0)
        ).reshape(-1, 2):
            loss_texts.append(unescape(self._decode(ids[start:end])))
        return turns, "".join(loss_texts), len(self._decode(ids))

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(self._encoding.encode_ordinary, _TEXT_CHUNK_PATTERN.findall(text))
            )
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")
