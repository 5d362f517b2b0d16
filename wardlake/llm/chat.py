"""Conversation formatting for training, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once, matching the model's input. The tokens of
each trained turn are then located by binary search for the turn's span in the token offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardlake.llm.ragged import lengths_to_offsets, ragged_ranges
from wardlake.llm.tokenizing import load_tokenizer, broadcast_vocabulary
from wardlake.llm.workers import BLOCK_BYTES, prepare_workers
from wardlake.session import store

_FORMATTED_SCHEMA = """
    conv_id long, section long, part long, is_whole boolean, n_turns long, text string,
    input_ids array<int>, token_starts array<int>, token_ends array<int>,
    loss_mask array<boolean>"""
_PARSED_SCHEMA = """
    conv_id long, section long, part long, is_whole boolean, n_turns long, text string,
    loss_text string, loss_chars long, formatted_chars long"""
_SUMMARY_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    The three markers are added as special tokens, so no token crosses a text boundary. Roles and
    texts are escaped by doubling backslashes and inserting a backslash after the first character
    of any marker or ``reserved`` vocabulary string.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"<[^<>\\]+>", token)
            for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string must be of the form <...>, without a backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The opening, separator and closing delimiters of a turn."""
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        """Escape backslashes and special tokens in ``text``."""
        text = text.replace("\\", "\\\\")
        for token in (*self.markers, *self.reserved):
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Sequence[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the start and end offsets of each turn's text."""
        parts = []
        for role, text in (map(self.escape, turn) for turn in turns):
            parts += self.opening, role, self.separator, text, self.closing
        starts = lengths_to_offsets([len(part) for part in parts])[:-1].reshape(-1, 5)
        return "".join(parts), starts[:, 3:]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into turns."""
        return [
            tuple(map(self.unescape, turn))
            for turn in self._turn_pattern.findall(rendered)
        ]

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        return re.compile("(.*?)".join(map(re.escape, self.markers)), re.DOTALL)


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that overlap any span. ``starts`` and ``ends`` must be sorted."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_indices = np.searchsorted(ends, spans[:, 0], side="right")
    end_indices = np.searchsorted(starts, spans[:, 1], side="left")
    mask = np.zeros(len(starts), bool)
    mask[ragged_ranges(start_indices, end_indices - start_indices).values] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    vocabulary: str,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has the rendered ``text``, its ``input_ids``, their ``token_starts`` and
    ``token_ends`` in code points, and a ``loss_mask`` over the texts of ``trained_roles``. Turns
    are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept, a null role
    or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other
    columns are ignored.

    A conversation of up to ``max_turns`` rows yields one example with ``is_whole`` set. A longer
    one is partitioned by turn range and yields examples of at most ``max_turns`` turns, ordered by
    ``section`` and ``part``. Their concatenated IDs and masks equal those of the full conversation.
    """
    prepare_workers(turns_df.sparkSession)
    vocabulary_broadcast = broadcast_vocabulary(turns_df.sparkSession, vocabulary)

    def build_examples(rows: Iterator[dict]) -> Iterator[dict]:
        for key, section_rows in groupby(
            rows, itemgetter("conv_id", "section", "is_whole")
        ):
            tokenizer = _build_tokenizer(vocabulary_broadcast.value, template)
            turn_iter = map(itemgetter("role", "text"), section_rows)
            for part, chunk in enumerate(
                iter(lambda: list(islice(turn_iter, max_turns)), [])
            ):
                text, spans = template.render(chunk)
                encoding = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(encoding.offsets, np.int32).T
                is_trained = np.array([role in trained_roles for role, _ in chunk])
                yield dict(
                    zip(("conv_id", "section", "is_whole"), key),
                    part=part,
                    n_turns=len(chunk),
                    text=text,
                    input_ids=encoding.ids,
                    token_starts=starts,
                    token_ends=ends,
                    loss_mask=mask_tokens(starts, ends, spans[is_trained]),
                )

    sort_keys = "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    partitioned_df = _assign_sections(turns_df, max_turns).repartition(
        "conv_id", "section"
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions(*sort_keys),
        build_examples,
        _FORMATTED_SCHEMA,
    )


def summarize_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of formatted examples for reconciliation with their source.

    Returns one row per conversation: ``n_turns``; ``turns_sha256`` over each role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the
    loss mask; and ``formatted_chars``. Unsplit conversations are hashed before the shuffle. The
    parts of a split conversation are hashed incrementally, in order.
    """
    prepare_workers(examples_df.sparkSession)

    def parse_examples(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            rendered, turns = row["text"], template.parse(row["text"])
            boundaries = np.flatnonzero(
                np.diff(row["loss_mask"], prepend=False, append=False)
            )
            spans = zip(
                row["token_starts"][boundaries[::2]],
                row["token_ends"][boundaries[1::2] - 1],
            )
            loss_text = "".join(
                template.unescape(rendered[start:end]) for start, end in spans
            )
            yield row | {
                "n_turns": len(turns),
                "text": "".join(f"{role}\n{text}\n" for role, text in turns),
                "loss_text": loss_text,
                "loss_chars": len(loss_text),
                "formatted_chars": len(rendered),
            }

    parts_df = _map_rows(
        examples_df.drop("input_ids"), parse_examples, _PARSED_SCHEMA
    ).withColumns(
        {
            name: F.expr(f"IF(is_whole, sha2({name}, 256), {name})")
            for name in ("text", "loss_text")
        }
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_rows(sorted_df, _summarize_conversations, _SUMMARY_SCHEMA)


def _summarize_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hash.update(part["text"].encode())
            loss_hash.update(part["loss_text"].encode())
        yield totals | {
            "conv_id": conv_id,
            "turns_sha256": (
                part["text"] if part["is_whole"] else turns_hash.hexdigest()
            ),
            "loss_sha256": (
                part["loss_text"] if part["is_whole"] else loss_hash.hexdigest()
            ),
        }


def _assign_sections(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``section``: an equal-width bucket of ``turn`` in long conversations, otherwise 0."""
    turns_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    stats_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("size"),
        F.expr("double(min(turn)) AS low"),
        F.max("turn").alias("high"),
    )
    oversized_df = store(stats_df.where(F.col("size") > max_turns))
    relative_position = F.expr("nvl((turn - low) / (high - low + 1), 1)")
    section = F.coalesce(
        F.floor(relative_position * F.ceil(F.col("size") / max_turns)), F.lit(0)
    )
    return turns_df.join(oversized_df, F.expr("conv_id <=> long_id"), "left").select(
        *turns_df.columns, section.alias("section"), F.isnull("size").alias("is_whole")
    )


@lru_cache(maxsize=1)
def _build_tokenizer(definition: str, template: ChatTemplate) -> Tokenizer:
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, passing array columns as NumPy arrays."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for row in func(row for batch in batches for row in _batch_to_records(batch)):
            buffer.append(row)
            estimated_bytes += len(row.get("text", "")) + 64
            if estimated_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _batch_to_records(batch: pa.RecordBatch) -> Iterable[dict]:
    columns = [
        (
            array.to_numpy(zero_copy_only=False)
            if pa.types.is_list(array.type)
            else array.to_pylist()
        )
        for array in batch.columns
    ]
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*columns))
