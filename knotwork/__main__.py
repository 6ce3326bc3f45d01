"""Run a job from the command line: `python -m knotwork JOB SOURCE [--set NAME=VALUE ...]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from knotwork.jobs import catalog
from knotwork.operators.embeddings import EmbeddingModel
from knotwork.session import build_session
from knotwork.sources.schemas import DEFAULT_VECTOR_SIZE, GraphNames


def get_generic_defaults(job: Callable) -> dict[str, Any]:
    """Return overrides for the job's example-specific defaults: timestamps, TTLs and vector size."""
    now = datetime.now(UTC)
    defaults = dict(
        as_of=now,
        loaded_at=now,
        ttl_seconds=None,
        default_ttls={},
        vector_size=DEFAULT_VECTOR_SIZE,
    )
    return {
        name: value
        for name, value in defaults.items()
        if name in inspect.signature(job).parameters
    }


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `NAME=VALUE` pairs into job keyword arguments: strings as is, timestamps as ISO 8601, others as JSON."""
    parameters = inspect.signature(job).parameters
    valid_names = [
        name
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    settings = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in valid_names:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; its settings are: {', '.join(valid_names) or 'none'}"
            )
        try:
            settings[name] = _parse_value(parameters[name].annotation, text)
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"cannot read {text!r} as a value of {name}: {error}"
            ) from error
    return settings


def _parse_value(kind: Any, text: str) -> Any:
    if kind in (str, str | None):
        return text
    if kind is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (
        kind(**json.loads(text))
        if kind in (EmbeddingModel, GraphNames)
        else json.loads(text)
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the specified job, or list all jobs if none is given."""
    jobs = jobs or catalog()
    parser = argparse.ArgumentParser(
        prog="knotwork", description="Run a job. Without arguments, list the jobs."
    )
    parser.add_argument("job", nargs="?", metavar="JOB")
    parser.add_argument(
        "source",
        nargs="?",
        metavar="SOURCE",
        help="a folder, catalog:DATABASE, or an import's URL",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--example",
        action="store_true",
        help="use the example's time, lifetimes and vector size",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs.items())
            )
        )
        return
    if args.job not in jobs:
        parser.error(f"no job {args.job!r}; run without arguments to list the jobs")
    if args.source is None:
        parser.error("SOURCE is required")
    try:
        settings = parse_settings(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    defaults = {} if args.example else get_generic_defaults(jobs[args.job])
    result = jobs[args.job](build_session(), args.source, **defaults | settings)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
