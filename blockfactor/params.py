"""Training parameters of the blocked SGD factorization."""

from __future__ import annotations

from dataclasses import dataclass, replace

LOSSES = ("l2", "nzsl")


@dataclass(frozen=True)
class SGDParams:
    """Hyper-parameters of one training run.

    rank       number of factors k per vector.
    num_blocks B: users go to block ``pmod(user, B)``; step t trains stratum
               ``t mod B`` whose movies go to block ``pmod(movie + s, B)``.
    num_steps  number of strata trained (one epoch is ``num_blocks`` steps).
    beta       decay exponent of the step size ``(tau0 + n)^-beta``.
    reg        L2 weight lambda; the penalty of a vector is divided by its
               rating count.  ``loss='nzsl'`` forces it to zero.
    tau0       step-size offset.
    seed       seed of the md5-derived start vectors.
    loss       'l2' (regularized) or 'nzsl' (plain squared loss).
    """

    rank: int = 8
    num_blocks: int = 10
    num_steps: int = 10
    beta: float = 0.6
    reg: float = 1.0
    tau0: float = 100.0
    seed: int = 42
    loss: str = "l2"

    def __post_init__(self) -> None:
        if int(self.rank) < 1:
            raise ValueError(f"rank must be >= 1, got {self.rank}")
        if int(self.num_blocks) < 1:
            raise ValueError(f"num_blocks must be >= 1, got {self.num_blocks}")
        if int(self.num_steps) < 0:
            raise ValueError(f"num_steps must be >= 0, got {self.num_steps}")
        if not self.beta > 0:
            raise ValueError(f"beta must be > 0, got {self.beta}")
        if not self.reg >= 0:
            raise ValueError(f"reg must be >= 0, got {self.reg}")
        if not self.tau0 >= 0:
            raise ValueError(f"tau0 must be >= 0, got {self.tau0}")
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}, got {self.loss!r}")

    @property
    def effective_reg(self) -> float:
        """The L2 weight actually applied: zero for the plain squared loss."""
        return 0.0 if self.loss == "nzsl" else float(self.reg)

    def with_(self, **changes) -> "SGDParams":
        return replace(self, **changes)
