"""Load job arguments from JSON or YAML. Each job's signature defines its configuration schema."""

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from almoner.modeling.learners import LEARNERS, Learner


def read_configuration(path: str) -> dict:
    text = Path(path).read_text(encoding="utf-8")
    if not path.endswith((".yaml", ".yml")):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading YAML needs PyYAML; install it or use JSON"
        ) from error
    return yaml.safe_load(text) or {}


def coerce_arguments(
    target: Callable, settings: Mapping[str, object], defaults: object = None
) -> dict[str, object]:
    """Coerce raw settings to the parameter types of `target`. Omitted nested fields keep their defaults."""
    parameters = {
        name: param
        for name, param in inspect.signature(target).parameters.items()
        if name != "spark"
    }
    if unknown := [name for name in settings if name not in parameters]:
        raise ValueError(
            f"{target.__name__} has no setting {', '.join(unknown)}; it takes {', '.join(parameters)}"
        )
    return {
        name: _coerce_value(
            value,
            parameters[name].annotation,
            getattr(defaults, name, parameters[name].default),
        )
        for name, value in settings.items()
    }


def _coerce_value(value: object, target_type: object, default: object = None) -> object:
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if value is None:
        return None
    if origin is UnionType:
        return _coerce_value(value, type_args[0], default)
    if origin is Mapping:
        return {key: _coerce_value(item, type_args[1]) for key, item in value.items()}
    if origin is Sequence:
        return tuple(
            _coerce_value(item, type_args[0])
            for item in ([value] if isinstance(value, str) else value)
        )
    if target_type is date:
        return date.fromisoformat(str(value))
    if target_type is Learner:
        value = dict(value)
        name = value.pop("kind", getattr(default, "kind", None))
        if name not in LEARNERS:
            raise ValueError(f"a learner needs a kind out of {', '.join(LEARNERS)}")
        target_type = LEARNERS[name]
    if is_dataclass(target_type):
        if isinstance(default, target_type):
            return replace(default, **coerce_arguments(target_type, value, default))
        return target_type(**coerce_arguments(target_type, value))
    return value
