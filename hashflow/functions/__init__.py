"""Scalar column expressions: ids, labels, times, ticks, payload text and seeded draws."""
from hashflow.functions.text import (
    first_sentence,
    hash_tokens,
    post_text,
    tag_label,
    tag_labels,
    utf8_text,
)
from hashflow.functions.time import (
    display_time,
    is_iso_time,
    iso_time,
    next_tick,
    parse_iso_time,
    tick_floor,
)
from hashflow.functions.draws import draw_int, draw_time, draw_word, sample_tags

__all__ = [
     "first_sentence", "hash_tokens", "post_text", "tag_label",
    "tag_labels", "utf8_text", "display_time", "is_iso_time", "iso_time", "next_tick",
    "parse_iso_time", "tick_floor", "draw_int", "draw_time", "draw_word", "sample_tags",
]
