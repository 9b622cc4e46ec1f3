"""Stretches of a text that were found by different means."""

from __future__ import annotations

Span = tuple[int, int, int]  # start, end and kind in any order, the end last


def apart(spans: list[Span], others: list[Span], start: int) -> list[Span]:
    """The ``spans`` that overlap none of ``others``; ``start`` is the place of a span's start in its tuple.

    Spans may not overlap each other. Both lists are walked once, in text order.
    """
    others, kept, i, reach = sorted(others, key=lambda s: s[start]), [], 0, -1
    for span in sorted(spans, key=lambda s: s[start]):
        while i < len(others) and others[i][start] < span[2]:
            reach = max(reach, others[i][2])
            i += 1
        if reach <= span[start]:
            kept.append(span)
    return kept
