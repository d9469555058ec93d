"""Job configuration: folders and model parameters, loaded from YAML or built in code."""

import dataclasses
from dataclasses import dataclass, field
from os import PathLike
from typing import Any

import yaml

from citelake import files
from citelake.functions.wordlists import GENERIC_TERMS
from citelake.schemas import SOURCES


@dataclass(frozen=True)
class Folders:
    """Input and output folders of the pipeline stages."""

    harvest: str
    raw: str
    processed: str
    analytics: str
    indexes: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Folders":
        """Use one subfolder of ``root`` per stage, unless ``overrides`` sets that stage's path."""
        defaults = {
            stage.name: files.join(root, stage.name)
            for stage in dataclasses.fields(cls)
        }
        return cls(**{**defaults, **overrides})


@dataclass(frozen=True)
class LinkSettings:
    """Similarity thresholds for linking duplicate works that can't be matched by DOI.

    If ``in_curation`` is set, the curated tables contain only the canonical work for each paper.
    """

    min_title_words: int = 4
    title_percent: int = 80
    max_year_gap: int = 1
    in_curation: bool = False


@dataclass(frozen=True)
class TopicSettings:
    """Training and inference iterate on a paper's topic weights until none changes by more than ``mixture_tolerance``.

    An ``update_decay`` below 1 gives later documents more weight in incremental updates of a saved model. If
    ``phrase_labels`` is set, training labels each topic with its most distinctive phrase instead of its top term.
    """

    enabled: bool = True
    num_topics: int = 20
    iterations: int = 50
    mixture_tolerance: float = 0.005
    update_decay: float = 0.7
    vocabulary_size: int = 10_000
    min_doc_freq: int = 10
    max_doc_share: float = 0.6
    seed: int = 42
    filler_words: tuple[str, ...] = GENERIC_TERMS
    phrase_labels: bool = False


@dataclass(frozen=True)
class GraphSettings:
    """If ``pagerank_tolerance`` is set, PageRank converges to that relative error instead of running fixed iterations.

    If ``community_resolution`` is set (usually to 1), community detection uses modularity instead of label propagation.
    """

    enabled: bool = True
    pagerank_iterations: int = 20
    pagerank_tolerance: float | None = None
    reset_probability: float = 0.15
    community_iterations: int = 10
    community_resolution: float | None = None


@dataclass(frozen=True)
class WalkSettings:
    """The error bound on a recommendation score is ``relative_error`` times the exact score plus ``absolute_error``.

    On large graphs, walks are sampled and the bound holds with high probability. Set ``certain`` to disable sampling.
    """

    stop_probability: float = 0.15
    relative_error: float = 0.02
    absolute_error: float = 0.0001
    seed: int = 42
    certain: bool = False


@dataclass(frozen=True)
class TrendSettings:
    enabled: bool = True
    baseline_periods: int = 2
    min_baseline_papers: int = 5
    min_current_papers: int = 3
    emerging_threshold: float = 0.3
    generic_labels: tuple[str, ...] = GENERIC_TERMS


@dataclass(frozen=True)
class RankingSettings:
    top_papers: int = 1000
    top_authors: int = 500


@dataclass(frozen=True)
class IndexSettings:
    """Search index settings. A refresh updates the index only if ``enabled`` is set."""

    name: str = "works"
    stemmed: bool = True
    enabled: bool = True


@dataclass(frozen=True)
class Config:
    folders: Folders
    sources: tuple[str, ...] = SOURCES
    linking: LinkSettings = LinkSettings()
    topics: TopicSettings = TopicSettings()
    graph: GraphSettings = GraphSettings()
    walks: WalkSettings = WalkSettings()
    trends: TrendSettings = TrendSettings()
    rankings: RankingSettings = RankingSettings()
    index: IndexSettings = IndexSettings()
    spark: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_sources := set(self.sources) - set(SOURCES):
            raise ValueError(
                f"unknown sources {sorted(unknown_sources)}; choose from {SOURCES}"
            )

    @property
    def index_folder(self) -> str:
        return files.join(self.folders.indexes, self.index.name)


def load_config(path: str | PathLike) -> Config:
    """Load a YAML file whose sections match the fields of :class:`Config`.

    Folders that aren't set explicitly default to subfolders of ``folders.root``. Unknown keys raise an
    error, so that a misspelt setting can't silently fall back to its default.
    """
    with open(path, encoding="utf-8") as stream:
        values = yaml.safe_load(stream) or {}
    folders = values.get("folders") or {}
    if "root" in folders:
        values["folders"] = {
            **dataclasses.asdict(Folders.under(folders.pop("root"))),
            **folders,
        }
    return _build_section(Config, values)


def _build_section(section_cls: type, values: dict[str, Any]):
    field_types = {
        setting.name: setting.type for setting in dataclasses.fields(section_cls)
    }
    if unknown_keys := set(values) - set(field_types):
        raise ValueError(
            f"unknown settings in {section_cls.__name__}: {sorted(unknown_keys)}"
        )

    def convert(name: str, value: Any) -> Any:
        if dataclasses.is_dataclass(field_types[name]):
            return _build_section(field_types[name], value or {})
        return tuple(value) if isinstance(value, list) else value

    return section_cls(**{name: convert(name, value) for name, value in values.items()})
