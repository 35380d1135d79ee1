"""The token-set score written out plainly, with a textbook longest common subsequence."""

from __future__ import annotations


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def token_set_ratio(s1: str, s2: str, lcs=lcs_dp) -> float:
    a = set(s1.split())
    b = set(s2.split())
    if not a or not b:
        return 0.0
    inter = a & b
    x = sorted(a - b)
    y = sorted(b - a)
    if inter and (not x or not y):
        return 100.0
    sx = " ".join(x)
    sy = " ".join(y)
    si = " ".join(sorted(inter))
    i = len(si)
    g = 1 if i else 0
    ta = i + g + len(sx)
    tb = i + g + len(sy)

    def r(d, n):
        return 100 - 100.0 * d / n

    best = r(len(sx) + len(sy) - 2 * lcs(sx, sy), ta + tb)
    if i:
        best = max(best, r(g + len(sx), i + ta), r(g + len(sy), i + tb))
    return best
