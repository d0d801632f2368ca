"""Re-exported helpers for joining a large table to a result set of unknown size."""

from shoptrail.operators.joins import SIEVE_WORDS, _sifted, join_stored

__all__ = ["SIEVE_WORDS", "_sifted", "join_stored"]
