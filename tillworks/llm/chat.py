"""Format chat transcripts as training text from a declarative template, using only built-in Spark functions.

The template is a finite-state machine over roles. Each turn triggers a state transition and emits the
role's segments, each with a loss mask flag. `segments` and `check_turn_order` handle conversations
of any size; `format_conversations` requires each conversation to fit in a single row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillworks.llm.corpus import sanitise_text

ESCAPE = "\\"
REJECTED = "rejected"
TURNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class RoleFormat:
    """The control strings around a role's text, and whether that text contributes to the training loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role formats and allowed turn order for a conversation.

    `transitions[state][role]` is the next state; a role with no transition rejects the conversation.
    A role missing from `roles` is rendered as `other[0]`, its name, `other[1]`, its text, `other[2]`.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        closings = {*self.other[1:], *(role.closing for role in self.roles.values())}
        if len({*self.openings} - closings) < len(self.openings):
            raise ValueError("every role needs an opening of its own")
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control:
                raise ValueError(
                    f"control string {control!r} is too short or holds the escape character"
                )
            for other in self.controls:
                suffix_overlaps = any(
                    other.startswith(control[start:])
                    for start in range(1, len(control))
                )
                if suffix_overlaps or (other != control and other in control):
                    raise ValueError(
                        f"control strings {control!r} and {other!r} overlap"
                    )
        if undeclared_states := {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        } - {*self.transitions}:
            raise ValueError(f"state {min(undeclared_states)!r} is not declared")

    @property
    def openings(self) -> list[str]:
        return [self.other[0], *(role.opening for role in self.roles.values())]

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                *self.other,
                *(
                    control
                    for role in self.roles.values()
                    for control in (role.opening, role.closing)
                ),
            }
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        control_patterns = (
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        )
        first_chars = "".join(
            re.escape(char)
            for char in sorted({ESCAPE, *(control[0] for control in self.controls)})
        )
        return regexp_replace(
            text, rf"[{first_chars}](?:(?<=\\)|{'|'.join(control_patterns)})", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def step(self, state: Column, role: Column) -> Column:
        next_state = lit(REJECTED)
        for source_state, next_states in self.transitions.items():
            for role_name, target_state in next_states.items():
                next_state = when(
                    (state == source_state) & (role == role_name), target_state
                ).otherwise(next_state)
        return next_state

    def emit(self, role: Column, text: Column) -> Column:
        """Build a turn's (text, loss) segments: opening, escaped text and closing. The loss excludes control strings."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for role_name, role_format in self.roles.items():
            opening = when(role == role_name, role_format.opening).otherwise(opening)
            closing = when(role == role_name, role_format.closing).otherwise(closing)
        loss = role.isin(
            [
                role_name
                for role_name, role_format in self.roles.items()
                if role_format.loss
            ]
        )
        parts = (
            (opening, lit(False)),
            (self.escape(text), loss),
            (closing, lit(False)),
        )
        return array(
            *(
                struct(part.alias("text"), loss_flag.alias("loss"))
                for part, loss_flag in parts
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text) turns."""

        def strip_delimiters(turn: Column, opening: str, closing: str) -> Column:
            return substring(
                turn, len(opening) + 1, length(turn) - len(opening) - len(closing)
            )

        def parse_turn(turn: Column) -> Column:
            role_and_text = strip_delimiters(turn, self.other[0], self.other[2])
            role, text = (
                substring_index(role_and_text, self.other[1], side) for side in (1, -1)
            )
            role = self.unescape(role)
            for role_name, role_format in self.roles.items():
                matches_role = turn.startswith(role_format.opening)
                role = when(matches_role, role_name).otherwise(role)
                text = when(
                    matches_role,
                    strip_delimiters(turn, role_format.opening, role_format.closing),
                ).otherwise(text)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        turns = split(formatted, f"(?={'|'.join(map(re.escape, self.openings))})")
        return transform(array_remove(turns, ""), parse_turn)


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", loss=True),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="start",
    accepting=("answered",),
)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one (conv_id, final_state, valid, segments, formatted) per conv_id.

    `segments` is an array of (text, loss), and `formatted` concatenates its texts. Out-of-order or
    incomplete conversations are still formatted, with `valid` set to false.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows are kept. Rows with a null conv_id form one conversation. Texts are never truncated.
    Other columns are ignored.
    """
    turns_df = (
        _normalise_turns(conversations)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns("role", "text").alias("turns"))
    )
    final_state = aggregate(
        "turns",
        lit(template.start),
        lambda state, turn: template.step(state, turn["role"]),
    )
    all_segments = flatten(
        transform("turns", lambda turn: template.emit(turn["role"], turn["text"]))
    )
    return turns_df.select(
        "conv_id", final_state.alias("final_state"), all_segments.alias("segments")
    ).select(
        "conv_id",
        "final_state",
        _is_accepting_state(template),
        "segments",
        array_join("segments.text", "").alias("formatted"),
    )


def segments(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return the `format_conversations` segments as (conv_id, turn, role, segment, text, loss) rows, with no shuffle."""
    exploded_segments = posexplode(template.emit(col("role"), col("text"))).alias(
        "segment", "emitted"
    )
    segments_df = _normalise_turns(conversations).select(
        "conv_id", "turn", "role", exploded_segments
    )
    return segments_df.select("conv_id", "turn", "role", "segment", "emitted.*")


def check_turn_order(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Validate turn order, returning (conv_id, final_state, valid) as in `format_conversations`.

    Each chunk of `stretch_turns` turn numbers is reduced to a map from start state to end state, and the maps
    are composed in order. This avoids reading the texts or collecting a whole conversation into one row.
    """
    states = lit([*template.transitions, REJECTED])
    chunk_id = coalesce(floor(col("turn") / stretch_turns), lit(2**63 - 1)).alias(
        "stretch"
    )
    chunks_df = (
        _normalise_turns(conversations)
        .groupBy("conv_id", chunk_id)
        .agg(_collect_sorted_turns("role")["role"].alias("roles"))
    )
    end_states = transform(
        states, lambda state: aggregate("roles", state, template.step)
    ).alias("to")
    transitions_df = chunks_df.groupBy("conv_id").agg(
        sort_array(collect_list(struct("stretch", end_states))).alias("maps")
    )
    final_state = aggregate(
        "maps.to",
        lit(template.start),
        lambda state, next_states: map_from_arrays(states, next_states)[state],
    )
    return transitions_df.select("conv_id", final_state.alias("final_state")).select(
        "*", _is_accepting_state(template)
    )


def _normalise_turns(conversations: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(""))
    return conversations.select(
        "conv_id", "turn", role.alias("role"), sanitise_text().alias("text")
    )


def _collect_sorted_turns(*fields: str) -> Column:
    return sort_array(
        collect_list(struct(isnull("turn").alias("unnumbered"), "turn", *fields))
    )


def _is_accepting_state(template: ChatTemplate) -> Column:
    return col("final_state").isin(*template.accepting).alias("valid")
