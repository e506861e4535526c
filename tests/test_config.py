import json
from datetime import date
from pathlib import Path

import pytest

from heedwise.config import BoundRule, Config, Period, Source, load_config
from heedwise.errors import ConfigError

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "example.yaml"


def load(tmp_path, settings):
    path = tmp_path / "config.json"
    path.write_text(json.dumps(settings))
    return load_config(path)


def test_example_config_matches_defaults():
    example = load_config(EXAMPLE_CONFIG_PATH)
    assert example == Config(
        sources=example.sources, use=example.use, paths=example.paths
    )
    assert example.chosen_sources() == [Source("lake", "data/lake")]


def test_values_are_coerced_to_declared_types(tmp_path):
    bounds = [{"level": "brand", "metric": "execution_rate", "minimum": 1}]
    config = load(
        tmp_path,
        {
            "period": {"start": "2025-02-01"},
            "use": "one",
            "anomalies": {"bounds": bounds},
        },
    )
    assert config.period == Period(start=date(2025, 2, 1))
    assert config.use == ("one",)
    assert config.anomalies.bounds == (
        BoundRule("brand", "execution_rate", minimum=1.0),
    )
    assert load(tmp_path, {"period": None}).period is None


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"layuot": {}}, "Unknown settings in config"),
        ({"layout": {"teams": "ten"}}, "config.layout.teams"),
        ({"sources": {"a": {"type": "ftp", "path": "x"}}}, "Unknown source type 'ftp'"),
        ({"sources": {"a": {"type": "lake"}}}, "config.sources.a is incomplete"),
        ({"period": {"start": "soon"}}, "not a date"),
        ({"period": {"end": "2024-01-01"}}, "ends before it starts"),
        ({"dialect": {"on_bad_lines": "guess"}}, "must be one of"),
        ({"dialect": {"quote": "''"}}, "single character"),
        ({"dialect": {"separator": '|"'}}, "not in it"),
        (
            {
                "sources": {
                    "a": {
                        "type": "files",
                        "path": "x",
                        "dialect": {"encoding": "runes"},
                    }
                }
            },
            "Unknown encoding",
        ),
        (
            {"anomalies": {"bounds": [{"level": "brand", "metric": "x"}]}},
            "minimum or a maximum",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, settings, message):
    with pytest.raises(ConfigError, match=message):
        load(tmp_path, settings)
