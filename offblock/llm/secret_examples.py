"""Synthetic training examples for the secret types and hard negatives that corpus labels rarely cover.

All values are randomly generated; none is a real credential.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa

from offblock.llm.secret_rules import Candidate, find_candidates

# Key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AIza",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
_SECRET_NAMES = "access_key auth client_secret credential db_pass key passphrase password private_key pwd token".split()
_NON_SECRET_NAMES = "author build class date file format host label mode module name path region title type version".split()
_WORDS = (
    "account admin application backup button cache client config connection content controller data default document "
    "event example factory handler image index install internal library manager message network number object "
    "output package public query release report request resource response service settings source static string "
    "system template test update user value window worker"
).split()
_BASE62 = string.ascii_letters + string.digits


def generate_synthetic_findings(
    count: int, snippets: Sequence[str], seed: int = 0
) -> Iterator[tuple[Candidate, bool]]:
    """Yield about ``count`` labelled candidates, half of them secrets, with context sampled from ``snippets``."""
    rng = random.Random(seed)
    texts, targets = [], []
    for i in range(count):
        is_secret = i % 2 == 0
        prefix, value, suffix = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        left_context = f"{_sample_snippet(rng, snippets)}{prefix}"
        texts.append(
            f"{left_context}{value}{suffix}{_sample_snippet(rng, snippets)[::-1]}"
        )
        targets.append(
            (range(len(left_context), len(left_context) + len(value)), is_secret)
        )
    for row, start, candidate, _ in find_candidates(
        pa.array(texts, pa.string()), [[] for _ in texts]
    ):
        if start in targets[row][0]:
            yield candidate, targets[row][1]


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    if rng.random() < 0.25:
        alphabet = rng.choice(
            [
                _BASE62,
                _BASE62 + "!#$%*",
                string.ascii_lowercase + string.digits,
                "0123456789ABCDEF",
            ]
        )
        return _generate_assignment(
            rng, _SECRET_NAMES, _random_string(rng, alphabet, 10, 40)
        )
    alphabet = rng.choice(
        [
            _BASE62,
            _BASE62 + "+/",
            _BASE62 + "-_",
            string.ascii_uppercase + string.digits,
        ]
    )
    value = rng.choice(["", rng.choice(_KEY_PREFIXES)]) + _random_string(
        rng, alphabet, 20, 64
    )
    return rng.choice(
        [
            ("", value, ""),
            ("Bearer ", value, ""),
            _generate_assignment(rng, _SECRET_NAMES + _WORDS[:10], value),
        ]
    )


def _generate_hard_negative(rng: random.Random) -> tuple[str, str, str]:
    words = rng.choices(_WORDS, k=rng.randint(2, 6))
    numbers = [_random_string(rng, string.digits, 1, 8) for _ in words]
    value = rng.choice(
        [
            rng.choice(["", "_", "-", "/", "."]).join(words),
            rng.choice(["", "_"]).join(words).upper(),
            "".join(map(str.title, words)) + rng.choice(["", numbers[0][:4]]),
            rng.choice("-_/").join(rng.sample(words + numbers[:2], len(words) + 2)),
            rng.choice(["", "-", "."]).join(numbers),
            str(uuid.UUID(int=rng.getrandbits(128))),
            rng.choice("xX*-_0") * rng.randint(8, 40),
        ]
    )
    return rng.choice(
        [
            ("", value, ""),
            _generate_assignment(rng, _NON_SECRET_NAMES + _SECRET_NAMES[-5:], value),
        ]
    )


def _generate_assignment(
    rng: random.Random, names: Sequence[str], value: str
) -> tuple[str, str, str]:
    name = rng.choice([str.lower, str.upper, str.title])(rng.choice(names))
    quote = rng.choice(["", '"', "'"])
    return f"{name}{rng.choice(['=', ' = ', ': '])}{quote}", value, quote


def _sample_snippet(rng: random.Random, snippets: Sequence[str]) -> str:
    """Return an empty string or a short snippet ending in whitespace."""
    filler = " ".join(rng.choices(_WORDS, k=4))
    return rng.choice(
        [
            "",
            f"{filler} ",
            f"{filler}\n",
            *(f"{rng.choice(snippets or [filler])} ",) * 2,
        ]
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
