"""Job CLI: ``python -m funnelrank JOB --data DIR [--output DIR] [--config FILE] [--set NAME=VALUE ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Union, get_args, get_origin, get_type_hints

from funnelrank.catalog import JOBS, Job
from funnelrank.config import MODELS, ScoreModel, SettingsError, require
from funnelrank.session import build_session
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import SchemaError

CLI_DESCRIPTION = "Purchase-intent scoring and conversion feeds."


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    description: str = CLI_DESCRIPTION,
) -> int:
    """Run the selected job. Return exit code 2 for invalid settings or input schemas; other errors propagate."""
    args = _build_parser(jobs, description).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelrank").setLevel(logging.INFO)
    job = jobs[args.job]
    output_param = inspect.signature(job).parameters.get("output")
    try:
        job_kwargs = build_job_kwargs(job, _load_settings(args))
        if output_param:
            require(
                bool(args.output) or output_param.default is None,
                f"{args.job} needs --output",
            )
            job_kwargs["output"] = args.output
        spark = build_session(f"funnelrank {args.job}")
        result_df = job(spark, args.data, **job_kwargs)
    except (SettingsError, SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if args.output and not output_param:
        result_df = OutputFolder(spark, args.output).save(args.job, result_df)
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0


def build_job_kwargs(job: Job, overrides: Mapping[str, Any]) -> dict[str, Any]:
    """Convert nested raw settings to typed keyword arguments for a job. Omitted settings keep their defaults."""
    defaults = _get_job_defaults(job)
    hints = get_type_hints(job)
    job_kwargs = {}
    for name, value in overrides.items():
        require(
            name in defaults,
            f"{job.__name__} has no setting {name!r}; it has: {', '.join(defaults) or 'none'}",
        )
        try:
            job_kwargs[name] = _coerce_value(hints[name], value, defaults[name])
        except (
            TypeError,
            ValueError,
            LookupError,
            AttributeError,
            ImportError,
        ) as error:
            raise SettingsError(f"bad value for {name}: {error}") from error
    return job_kwargs


def _get_job_defaults(job: Job) -> dict[str, Any]:
    return {
        name: value
        for name, value in (job.__kwdefaults__ or {}).items()
        if name != "output"
    }


def _coerce_value(hint: Any, value: Any, default: Any = None) -> Any:
    """Coerce a JSON value or command-line string to the annotated type."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin in (Union, UnionType):
        (inner_type,) = (type_arg for type_arg in type_args if type_arg is not NoneType)
        return None if value is None else _coerce_value(inner_type, value, default)
    if hint is ScoreModel and isinstance(value, str):
        return MODELS[value]
    if dataclasses.is_dataclass(hint):
        hints = get_type_hints(hint)
        fields = {
            name: _coerce_value(hints[name], item, getattr(default, name, None))
            for name, item in value.items()
        }
        return (
            hint(**fields)
            if default is None
            else dataclasses.replace(default, **fields)
        )
    if origin is Mapping:
        merged = dict(default or {})
        for key, item in value.items():
            merged[key] = (
                None
                if item is None
                else _coerce_value(type_args[1], item, merged.get(key))
            )
        return {key: item for key, item in merged.items() if item is not None}
    if origin is tuple:
        items = filter(None, value.split(",")) if isinstance(value, str) else value
        return tuple(_coerce_value(type_args[0], item) for item in items)
    if origin is Callable:
        return pkgutil.resolve_name(value)
    require(
        isinstance(value, str | int | float),
        f"expected a single {hint.__name__}, not {value!r}",
    )
    return hint.fromisoformat(value) if hint in (date, datetime) else hint(str(value))


def _load_settings(args: argparse.Namespace) -> dict[str, Any]:
    """Load settings from the config file and apply ``--set`` overrides."""
    settings = json.loads(args.config.read_text("utf-8")) if args.config else {}
    for assignment in args.set:
        path, separator, raw_value = assignment.partition("=")
        require(bool(separator), f"--set needs NAME=VALUE, not {assignment!r}")
        *parents, name = path.split(".")
        target = settings
        for parent in parents:
            target = target.setdefault(parent, {})
            require(
                isinstance(target, dict), f"{parent} is given both whole and in parts"
            )
        target[name] = None if raw_value == "null" else raw_value
    return settings


def _flatten_settings(value: Any, *path: str) -> Iterator[str]:
    """Flatten nested settings into the equivalent ``--set`` assignments."""
    if dataclasses.is_dataclass(value):
        value = vars(value)
    if isinstance(value, Mapping):
        for name, item in value.items():
            yield from _flatten_settings(item, *path, name)
    else:
        items = (
            value if isinstance(value, tuple) else ["null" if value is None else value]
        )
        yield f"{'.'.join(path)}={','.join(map(str, items))}"


def _build_parser(jobs: Mapping[str, Job], description: str) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    common.add_argument(
        "--output",
        metavar="DIR",
        help="folder for the results; reuse it to resume or rerun a job",
    )
    common.add_argument(
        "--config", type=Path, metavar="FILE", help="JSON file of settings"
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting, such as window.end=2017-04-20",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="funnelrank", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_description = inspect.getdoc(job)
        defaults = "".join(
            f"\n  {assignment}"
            for assignment in _flatten_settings(_get_job_defaults(job))
        )
        subparsers.add_parser(
            name,
            parents=[common],
            help=job_description.splitlines()[0].replace("%", "%%"),
            description=job_description,
            epilog=f"settings:{defaults or ' none'}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
    return parser
