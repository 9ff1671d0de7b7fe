"""A plain-Python model of blocked SGD, written from the update rules.

It runs the same schedule as the Spark plan one rating at a time and serves
as the brute-force answer the distributed training is compared with.
"""

import hashlib


def seeded(side, ident, rank, seed=42):
    out = []
    for d in range(rank):
        digest = hashlib.md5(f"{seed}:{side}:{ident}:{d}".encode()).hexdigest()
        out.append(int(digest[:8], 16) / 2**32)
    return out


def train(ratings, rank, num_blocks, num_steps, beta, reg, tau0=100.0, seed=42, start=None):
    """ratings: list of (user, movie, rating).  Returns (W, H, trace)."""
    n_user, n_movie = {}, {}
    for u, m, _ in ratings:
        n_user[u] = n_user.get(u, 0) + 1
        n_movie[m] = n_movie.get(m, 0) + 1
    start = start or {}
    W = {u: list(start.get(("W", u), seeded("W", u, rank, seed))) for u in n_user}
    H = {m: list(start.get(("H", m), seeded("H", m, rank, seed))) for m in n_movie}
    trace = [mse(ratings, W, H)]
    n0 = 0
    B = num_blocks
    for step in range(num_steps):
        s = step % B
        blocks = {}
        for u, m, r in ratings:
            if (u - m) % B == s:
                blocks.setdefault(u % B, []).append((u, m, r))
        count = 0
        for b in sorted(blocks):
            rows = sorted(blocks[b])
            for p, (u, m, r) in enumerate(rows):
                eps = (tau0 + n0 + p) ** (-beta)
                w, h = W[u], H[m]
                g = -2.0 * (r - sum(x * y for x, y in zip(w, h)))
                cw = 2.0 * reg / n_user[u]
                ch = 2.0 * reg / n_movie[m]
                W[u] = [wi - eps * (g * hi + cw * wi) for wi, hi in zip(w, h)]
                H[m] = [hi - eps * (g * wi + ch * hi) for wi, hi in zip(w, h)]
            count += len(rows)
        n0 += count
        trace.append(mse(ratings, W, H))
    return W, H, trace


def mse(ratings, W, H):
    tot = 0.0
    for u, m, r in ratings:
        w, h = W.get(u), H.get(m)
        pred = sum(x * y for x, y in zip(w, h)) if w is not None and h is not None else 0.0
        tot += (r - pred) ** 2
    return tot / len(ratings) if ratings else None
