"""Job configuration, defined as frozen dataclasses and loaded from a YAML or JSON file.

The defaults reflect the current business rules, so a configuration file only needs to specify its inputs and
any overrides.
"""

import codecs
import json
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from heedwise.errors import ConfigError

SOURCE_TYPES = ("lake", "table", "files")

Level = Literal["overall", "country", "brand", "usecase"]


@dataclass(frozen=True)
class Period:
    """An inclusive range of export dates."""

    start: date = date(2025, 1, 1)
    end: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ConfigError(f"The period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


@dataclass(frozen=True)
class Dialect:
    """Parsing options for text extracts, including how to handle malformed lines and lines with extra fields.

    The separator may be any string, and the encoding any Python codec. A quote opens a quoted field only at the
    start of the field. ``columns`` selects the columns to read and defaults to the union of all headers. Disable
    ``multiline`` if no field contains a line break: each line is then one record, which Spark can scan without Python.
    """

    separator: str = "|"
    quote: str = '"'
    encoding: str = "latin-1"
    on_bad_lines: Literal["skip", "warn", "error"] = "skip"
    columns: tuple[str, ...] = ()
    multiline: bool = True

    def __post_init__(self) -> None:
        if not self.separator or len(self.quote) != 1 or self.quote in self.separator:
            raise ConfigError(
                "There must be a separator, and the quote must be a single character that is not in it"
            )
        if {"\r", "\n"} & {*self.separator, self.quote}:
            raise ConfigError("Neither the separator nor the quote may be a line break")
        try:
            codecs.lookup(self.encoding)
        except LookupError as error:
            raise ConfigError(f"Unknown encoding {self.encoding!r}") from error


@dataclass(frozen=True)
class Source:
    """A snapshot data source. ``path`` is any URI that the cluster's Hadoop client can read.

    A ``lake`` has one ``generated_date=`` partition per export, a ``table`` is a single Parquet table,
    and ``files`` is a directory of extracts with file names matching ``pattern``. Text extracts use the source's
    ``dialect``, falling back to the global one.
    """

    type: str
    path: str
    pattern: str = "REPORTING_EXTRACT_*.txt"
    recursive: bool = False
    dialect: Dialect | None = None

    def __post_init__(self) -> None:
        if self.type not in SOURCE_TYPES:
            raise ConfigError(
                f"Unknown source type {self.type!r}; choose from {list(SOURCE_TYPES)}"
            )


@dataclass(frozen=True)
class Cleaning:
    """Raw column mappings and the suggestion types that a rep can act on.

    ``more_date_formats`` are Spark datetime patterns, tried in order when a date matches no built-in format.
    """

    key: str = "guid"
    dates: tuple[str, ...] = (
        "sugg_posted_date",
        "sugg_expiry_date",
        "dismissal_date",
        "response_date",
        "sugg_completion_date",
    )
    more_date_formats: tuple[str, ...] = ()
    input_order: tuple[str, ...] = (
        "generated_date",
        "source_file",
        "source_folder",
        "row_no",
    )
    stripped: tuple[str, ...] = (
        "suggestion_external_id_vod__c",
        "record_type_name_vod__c",
    )
    adopted: str = "adopted_vod__c"
    actioned: str = "actioned_vod__c"
    dismissed: str = "dismissed_vod__c"
    completed: str = "marked_as_complete_vod__c"
    product: str = "prod_name"
    type_key: str = "metric_group_sk"
    map_key: str = "metric_sk"
    actionable_types: tuple[str, ...] = ("Schedule a Call", "Send a VAE")

    @property
    def flags(self) -> tuple[str, ...]:
        return (self.adopted, self.actioned, self.dismissed, self.completed)

    @property
    def counted(self) -> tuple[str, ...]:
        """The raw columns required to compute the KPI counts."""
        return (self.key, self.product, self.type_key, *self.dates, *self.flags)


@dataclass(frozen=True)
class TrendRule:
    """Compare a rate's latest monthly value with the preceding months."""

    level: Level
    metric: str
    direction: Literal["both", "spike", "drop"] = "both"


@dataclass(frozen=True)
class BoundRule:
    """Compare a rate with fixed bounds. A rate equal to a bound passes."""

    level: Level
    metric: str
    minimum: float | None = None
    maximum: float | None = None
    severity: str = "warning"

    def __post_init__(self) -> None:
        if self.minimum is None and self.maximum is None:
            raise ConfigError(
                f"The bound on {self.metric} needs a minimum or a maximum"
            )


@dataclass(frozen=True)
class AnomalyRules:
    """The rates to monitor and their anomaly detection thresholds."""

    warning_z: float = 1.5
    critical_z: float = 2.0
    min_history: int = 2
    trends: tuple[TrendRule, ...] = (
        TrendRule("overall", "adherence_rate"),
        TrendRule("overall", "acceptance_rate_total"),
        TrendRule("overall", "dismissal_rate_total"),
        TrendRule("overall", "no_action_rate"),
        TrendRule("country", "adherence_rate"),
        TrendRule("country", "acceptance_rate_total"),
        TrendRule("country", "no_action_rate"),
    )
    bounds: tuple[BoundRule, ...] = (
        BoundRule("country", "adherence_rate", minimum=0.50),
        BoundRule("country", "no_action_rate", maximum=0.35),
        BoundRule("country", "dismissal_rate_total", maximum=0.40, severity="critical"),
        BoundRule("brand", "adherence_rate", minimum=0.50),
        BoundRule("brand", "no_action_rate", maximum=0.35),
    )


@dataclass(frozen=True)
class UsecaseRules:
    """Use case grouping and performance thresholds. Names that share a prefix in ``families`` are grouped together."""

    families: tuple[str, ...] = ("CEI",)
    min_acceptance: float = 0.50
    max_dismissal: float = 0.20
    max_no_action: float = 0.20
    min_volume: int = 50
    good_acceptance: float = 0.70
    very_good_acceptance: float = 0.80


# Seed keywords for each dismissal theme, so that reasons can be classified before any answers are labelled.
THEME_KEYWORDS = {
    "already planned": ("booked", "planned", "scheduled"),
    "already covered": ("covered", "discussed"),
    "bad timing": ("leave", "holiday", "pause", "soon"),
    "no access": ("access", "closed"),
    "channel or consent": ("consent", "channel", "prefers"),
    "wrong contact data": ("address", "retired"),
    "not relevant": ("relevant", "fit"),
    "material not ready": ("material", "translation"),
    "territory or workload": ("colleague", "territory", "travel", "workload"),
    "product not available": ("listed", "stock", "budget"),
    "duplicate": ("duplicate", "twice"),
}


@dataclass(frozen=True)
class Themes:
    """Settings for classifying dismissal reasons by theme.

    Each keyword in ``cues`` is weighted as ``cue_weight`` labelled answers. A word that only occurs with one theme
    adds nearly 1 to that theme's score. A reason is labelled ``unplaced`` if no theme reaches ``min_evidence``,
    and ``unanswered`` if it has no words. Labels from ``held_out_survey`` are excluded from training and used to
    measure accuracy.
    """

    cues: dict[str, tuple[str, ...]] = field(default_factory=THEME_KEYWORDS.copy)
    cue_weight: int = 10
    min_evidence: float = 0.5
    unplaced: str = "other"
    unanswered: str = "no answer"
    held_out_survey: int | None = None


@dataclass(frozen=True)
class Layout:
    """Row limits and colour band thresholds for the report tables."""

    pareto_reasons: int = 15
    charted_reasons: int = 5
    anomalies: int = 12
    teams: int = 10
    team_prefix: str = "ORG_FIELD_"
    heatmap_usecases: int = 10
    usecases_per_page: int = 8
    callouts_per_page: int = 6
    heatmap_bands: tuple[float, ...] = (0.31, 0.51, 0.71)
    acceptance_bands: tuple[float, ...] = (0.40, 0.60, 0.80)
    dismissal_bands: tuple[float, ...] = (0.10, 0.20, 0.35)
    no_action_bands: tuple[float, ...] = (0.30, 0.50)


@dataclass(frozen=True)
class Mail:
    """Briefing email settings. A ``{name}`` placeholder is filled from that column of the market's row."""

    subject: str = "Use case review — {market_name} ({period})"
    body: str = "Hello {owner_name},\n\n{summary}\n\nBest regards,\nField Analytics"
    attachment_key: str = "reports/{market}/performance_report_{market}.pptx"
    max_attachment_bytes: int = 30 * 1024 * 1024


@dataclass(frozen=True)
class TextService:
    """Settings for the LLM that generates summaries. ``client`` is an import path of the form ``module:function``."""

    client: str | None = None
    attempts: int = 3
    pause_seconds: float = 2.0
    parallel_calls: int = 8
    fail_on_error: bool = False

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.parallel_calls < 1:
            raise ConfigError(
                "The text service needs at least one attempt and one parallel call"
            )


@dataclass(frozen=True)
class Paths:
    """Paths of the output directory and the non-snapshot inputs. Each job requires only the paths it uses."""

    output: str | None = None
    type_map: str | None = None
    market_names: str | None = None
    owners: str | None = None
    reason_labels: str | None = None
    replies: str | None = None
    requests: str | None = None
    store: str | None = None

    def required(self, name: str) -> str:
        path = getattr(self, name)
        if not path:
            raise ConfigError(f"This job needs the setting paths.{name}")
        return path


@dataclass(frozen=True)
class Config:
    """Top-level configuration.

    ``use`` selects which ``sources`` to read and defaults to all. A null ``period`` reads every export.
    Streams need their schema up front: ``stream_columns`` declares the Spark type of any extra column to keep and
    of any column to read as a non-string type. ``stream_cells`` is the initial number of state buckets for the KPI
    streams; aim for one per few thousand suggestions expected over the lifetime of the stream.
    """

    sources: dict[str, Source] = field(default_factory=dict)
    use: tuple[str, ...] = ()
    period: Period | None = Period()
    paths: Paths = Paths()
    dialect: Dialect = Dialect()
    stream_columns: dict[str, str] = field(default_factory=dict)
    stream_cells: int | None = None
    cleaning: Cleaning = Cleaning()
    anomalies: AnomalyRules = AnomalyRules()
    usecases: UsecaseRules = UsecaseRules()
    themes: Themes = field(default_factory=Themes)
    layout: Layout = Layout()
    mail: Mail = Mail()
    text_service: TextService = TextService()
    log_level: Literal["DEBUG", "INFO", "WARNING", "ERROR"] = "INFO"

    def chosen_sources(self) -> list[Source]:
        if not self.sources:
            raise ConfigError("The configuration names no sources")
        for name in self.use:
            if name not in self.sources:
                raise ConfigError(
                    f"Unknown source {name!r}; choose from {sorted(self.sources)}"
                )
        return [self.sources[name] for name in self.use or self.sources]


def load_config(path: str | Path) -> Config:
    """Load a ``.json`` or YAML configuration file. Unknown keys raise an error so that typos are caught."""
    path = Path(path)
    if not path.is_file():
        raise ConfigError(f"Configuration file not found: {path}")
    parse = json.loads if path.suffix == ".json" else _parse_yaml
    try:
        settings = parse(path.read_text(encoding="utf-8"))
    except ValueError as error:
        raise ConfigError(f"Cannot parse {path}: {error}") from error
    return _convert(settings or {}, Config, "config")


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "Reading YAML needs PyYAML; install it or use a .json file"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error


def _convert(value: Any, target_type: Any, key_path: str) -> Any:
    """Convert a parsed value to ``target_type``. ``key_path`` identifies the setting in error messages."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return None if value is None else _convert(value, type_args[0], key_path)
    if origin is Literal:
        if value not in type_args:
            raise ConfigError(
                f"{key_path} must be one of {list(type_args)}, not {value!r}"
            )
        return value
    if origin is tuple:
        items = value if isinstance(value, list) else [value]
        return tuple(_convert(item, type_args[0], key_path) for item in items)
    if origin is dict and isinstance(value, Mapping):
        return {
            name: _convert(item, type_args[1], f"{key_path}.{name}")
            for name, item in value.items()
        }
    if is_dataclass(target_type) and isinstance(value, Mapping):
        return _convert_section(value, target_type, key_path)
    if target_type is date and isinstance(value, str):
        try:
            return date.fromisoformat(value)
        except ValueError as error:
            raise ConfigError(f"{key_path} is not a date: {value!r}") from error
    if type(value) is target_type:
        return value
    if target_type is float and type(value) is int:
        return float(value)
    raise ConfigError(f"{key_path} must be a {target_type.__name__}, not {value!r}")


def _convert_section(
    values: Mapping[str, Any], section_cls: type, key_path: str
) -> Any:
    field_types = get_type_hints(section_cls)
    if unknown_keys := [name for name in values if name not in field_types]:
        raise ConfigError(f"Unknown settings in {key_path}: {unknown_keys}")
    converted = {
        name: _convert(value, field_types[name], f"{key_path}.{name}")
        for name, value in values.items()
    }
    try:
        return section_cls(**converted)
    except TypeError as error:
        raise ConfigError(f"{key_path} is incomplete: {error}") from error
