"""Step-by-step models of the stateful rules, used as brute-force references in tests.

They walk the rows one at a time in arrival order exactly as the rules are
stated, with no attempt at efficiency.
"""

from __future__ import annotations

MAX_WM = 9223372036854775807


def watermarks(rows, delay):
    """rows: list of (seq, key, value, ts) sorted by seq. Returns wm_before, wm_after lists."""
    before, after, mx = [], [], None
    for r in rows:
        before.append(None if mx is None else mx - delay - 1)
        mx = r[3] if mx is None else max(mx, r[3])
        after.append(mx - delay - 1)
    return before, after


def first_at_or_above(afters, e):
    for w in afters:
        if w >= e:
            return w
    return MAX_WM


def sessions(rows, gap, delay):
    """Sessions under the per-row watermark. Returns (closed sessions, late rows).

    A session is (key, start, end, fired_watermark, [rows in seq order]). A
    key's sessions are closed when its next row arrives (the watermark then
    is at least as high as at any earlier moment), and the firing watermark
    is the first watermark value at or above end - 1.
    """
    import bisect

    wb, wa = watermarks(rows, delay)
    open_ = {}  # key -> list of [start, end, members]
    closed, late = [], []
    for i, r in enumerate(rows):
        seq, key, value, t = r
        w = wb[i]
        ss = open_.setdefault(key, [])
        if w is not None:
            for s in [s for s in ss if s[1] - 1 <= w]:
                closed.append((key, s))
            ss[:] = [s for s in ss if s[1] - 1 > w]
        lo, hi = t, t + gap
        touching = [s for s in ss if s[0] <= hi and s[1] >= lo]
        start = min([lo] + [s[0] for s in touching])
        end = max([hi] + [s[1] for s in touching])
        if w is not None and end - 1 <= w:
            late.append(r)
            continue
        members = [r] + [m for s in touching for m in s[2]]
        ss[:] = [s for s in ss if s not in touching] + [[start, end, members]]
    for k, lst in open_.items():
        for s in lst:
            closed.append((k, s))
    out = []
    for k, (start, end, members) in closed:
        j = bisect.bisect_left(wa, end - 1)
        out.append((k, start, end, wa[j] if j < len(wa) else MAX_WM, sorted(members)))
    return out, late


def pairs(events):
    """events: list of (key, seq, side, value) sorted by (seq, side). Returns pairs and pending."""
    slot = {}
    out = []
    for key, seq, side, value in events:
        waiting = slot.get(key)
        if waiting is not None and waiting[1] != side:
            left, right = (waiting, (seq, side, value)) if side == 1 else ((seq, side, value), waiting)
            out.append((key, left[0], right[0], left[2], right[2]))
            slot[key] = None
        else:
            slot[key] = (seq, side, value)
    pending = {k: v for k, v in slot.items() if v is not None}
    return out, pending


def ledger(events):
    """events: list of (key, seq, side) sorted by (seq, side). Returns {(side, seq): (key, outcome, other seq)}."""
    slot, out = {}, {}
    for key, seq, side in events:
        if key is None:
            out[side, seq] = (key, "no_key", None)
            continue
        waiting = slot.pop(key, None)
        if waiting and waiting[0] != side:
            out[waiting] = (key, "paired", seq)
            out[side, seq] = (key, "paired", waiting[1])
            continue
        if waiting:
            out[waiting] = (key, "replaced", seq)
        slot[key] = (side, seq)
        out[side, seq] = (key, "waiting", None)
    return out


def dynamic_sessions(rows, gap_of):
    """Sessions with a per-row gap, all rows counted: rows sorted by (key, time, seq) chained by reach."""
    by_key = {}
    for seq, key, value, t in rows:
        by_key.setdefault(key, []).append((t, seq, value))
    out = []
    for key, lst in by_key.items():
        lst.sort()
        cur = None
        for t, _, v in lst:
            reach = t + gap_of(v)
            if cur is None or t > cur[1]:
                if cur:
                    out.append((key, *cur))
                cur = [t, reach, 1, v]
            else:
                cur[1] = max(cur[1], reach)
                cur[2] += 1
                cur[3] += v
        out.append((key, *cur))
    return out
