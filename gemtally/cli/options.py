"""CLI options shared by multiple commands."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from gemtally.functions.times import WINDOW_SECONDS

# A callable that registers an argument on a command's parser.
Option = Callable[[ArgumentParser], object]


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return lambda parser: parser.add_argument(
        flag, help=help_text + default_suffix, **kwargs
    )


def positive(text: str) -> float:
    if not float(text) > 0:
        raise ArgumentTypeError(f"must be above 0, unlike {text}")
    return float(text)


def named_number(text: str) -> tuple[str, float]:
    name, _, number = text.partition("=")
    return name, positive(number)


TABLES = option("--source", "a folder of Parquet tables", required=True)
OUTPUT = option("--output", "the folder to write to", required=True)
WINDOW = option(
    "--window-seconds", "the window size", type=positive, default=WINDOW_SECONDS
)
OFFSET = option(
    "--offset-seconds", "how far past the epoch windows start", type=float, default=0
)
STRICT = option(
    "--strict",
    "fail on an invalid line instead of quarantining it",
    action="store_true",
)
SEED = option("--seed", "the seed of the repeatable draw", type=int, default=1)
