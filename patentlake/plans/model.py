"""All datasets of one build, wired together and shared.

``PatentTables`` exposes every output of the preprocessing build as a lazily built,
memoised DataFrame, so a job that needs several outputs (the whole build, or an analytics
query over three of them) plans each shared table once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patentlake.plans import classes, entities, geography
from patentlake.sources.tables import Sources

# The 32 outputs of the preprocessing build, in build order.
OUTPUT_NAMES = [
    "assignee",
    "inventor",
    "patent_utility_temp",
    "patent_abstract",
    "application",
    "patn_citation",
    "patent_utility",
    "patent_assignee",
    "patent_inventor",
    "patent_extra_info",
    "inventor_lastknown_location",
    "patent_cpc",
    "patent_cpc3",
    "patent_cpc4",
    "cpc3_patent_info",
    "cpc4_patent_info",
    "cpc3_patent_info_grant_date_top5",
    "cpc3_patent_info_citation_top5",
    "cpc4_patent_info_grant_date_top5",
    "cpc4_patent_info_citation_top5",
    "cpc3_assignee_cnts",
    "cpc3_assignee_cnts_top5",
    "cpc4_assignee_cnts",
    "cpc4_assignee_cnts_top5",
    "cpc3_inventor_cnts",
    "cpc3_inventor_cnts_top5",
    "cpc4_inventor_cnts",
    "cpc4_inventor_cnts_top5",
    "cpc3_country_cnts",
    "cpc3_country_cnts_top5",
    "cpc4_country_cnts",
    "cpc4_country_cnts_top5",
]

# Ranking column of each top-5 output; the written files are sorted by it, descending.
TOP5_SORT = {
    "cpc3_patent_info_grant_date_top5": "grant_date",
    "cpc4_patent_info_grant_date_top5": "grant_date",
    "cpc3_patent_info_citation_top5": "patent_forward_citations",
    "cpc4_patent_info_citation_top5": "patent_forward_citations",
    "cpc3_assignee_cnts_top5": "cnts",
    "cpc4_assignee_cnts_top5": "cnts",
    "cpc3_inventor_cnts_top5": "cnts",
    "cpc4_inventor_cnts_top5": "cnts",
    "cpc3_country_cnts_top5": "cnts",
    "cpc4_country_cnts_top5": "cnts",
}

# Which tables of the build every table reads.  Those that only read sources are left out.
READS = {
    "patent_utility": ["patn_citation"],
    "patent_assignee": ["assignee_links"],
    "patent_inventor": ["inventor_links"],
    "patent_extra_info": ["patent_utility"],
    "patent_cpc": ["patent_utility"],
    "assignee_rows": ["assignee_links"],
    "inventor_rows": ["inventor_links"],
    "country_rows": ["patent_extra_info"],
}
for _level in (3, 4):
    _patents, _members = f"class_patents{_level}", f"class_members{_level}"
    READS |= {
        f"patent_cpc{_level}": ["patent_cpc"],
        _patents: ["patent_utility", f"patent_cpc{_level}"],
        _members: [_patents],
        f"cpc{_level}_patent_info": [_patents],
        f"cpc{_level}_patent_info_grant_date_top5": [_patents],
        f"cpc{_level}_patent_info_citation_top5": [_patents],
    }
    for _kind in ("assignee", "inventor", "country"):
        _counts = f"{_kind}_counts{_level}"
        READS |= {
            _counts: [_members, f"{_kind}_rows"],
            f"cpc{_level}_{_kind}_cnts": [_counts],
            f"cpc{_level}_{_kind}_cnts_top5": [_counts],
        }


def shared_tables(names: Iterable[str]) -> list[list[str]]:
    """Tables that several tables need to build ``names``, each layer reading earlier ones only.

    Writing an output counts as reading it.
    """
    readers, todo, depth = Counter(names), list(dict.fromkeys(names)), {}
    while todo:
        for read in READS.get(todo.pop(), []):
            if not readers[read]:
                todo.append(read)
            readers[read] += 1

    def depth_of(name: str) -> int:
        if name not in depth:
            depth[name] = 1 + max(map(depth_of, READS.get(name, [])), default=0)
        return depth[name]

    layers: dict[int, list[str]] = {}
    for name, times in readers.items():
        if times > 1:
            layers.setdefault(depth_of(name), []).append(name)
    return [layers[k] for k in sorted(layers)]


class PatentTables:
    """Every dataset of the build over one set of sources."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> PatentTables:
        return cls(Sources(spark, root))

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # ----- entities -------------------------------------------------------------------
    @cached_property
    def clean_assignee(self) -> DataFrame:
        return entities.build_clean_assignee(self.sources["assignee"])

    @cached_property
    def clean_inventor(self) -> DataFrame:
        return entities.build_clean_inventor(self.sources["inventor"])

    @cached_property
    def utility_assignee_links(self) -> DataFrame:
        return entities.build_utility_links(self.sources["patent_assignee"], "assignee_id", "asg_str")

    @cached_property
    def utility_inventor_links(self) -> DataFrame:
        return entities.build_utility_links(self.sources["patent_inventor"], "inventor_id", "inv_str")

    @cached_property
    def patent_utility_temp(self) -> DataFrame:
        return entities.build_patent_utility_temp(self.sources["patent"])

    @cached_property
    def patent_abstract(self) -> DataFrame:
        return entities.build_patent_abstract(self.sources["patent"])

    @cached_property
    def application_dates(self) -> DataFrame:
        return entities.build_application_dates(self.sources["application"])

    @cached_property
    def kept_citations(self) -> DataFrame:
        return entities.kept_citations(self.sources["uspatentcitation"])

    @cached_property
    def patn_citation(self) -> DataFrame:
        return entities.build_patn_citation(self.sources["uspatentcitation"])

    @cached_property
    def patent_utility(self) -> DataFrame:
        return entities.build_patent_utility(
            self.patent_utility_temp, self.application_dates, self.patn_citation
        )

    @cached_property
    def assignee_links(self) -> DataFrame:
        """Resolved assignee links with their ``location_id``."""
        return entities.resolve_links(
            self.utility_assignee_links, self.patent_utility_temp, self.clean_assignee,
            "asg_str", "asg_id",
        )

    @cached_property
    def inventor_links(self) -> DataFrame:
        """Resolved inventor links with their ``location_id``."""
        return entities.resolve_links(
            self.utility_inventor_links, self.patent_utility_temp, self.clean_inventor,
            "inv_str", "inv_id",
        )

    # ----- geography ------------------------------------------------------------------
    @cached_property
    def patent_extra_info(self) -> DataFrame:
        return geography.build_patent_extra_info(
            self.sources["rawinventor"], self.sources["rawlocation"], self.patent_utility
        )

    @cached_property
    def inventor_lastknown_location(self) -> DataFrame:
        return geography.build_inventor_lastknown_location(
            self.utility_inventor_links, self.patent_utility_temp, self.application_dates,
            self.sources["geo_location"], self.clean_inventor,
        )

    # ----- classes --------------------------------------------------------------------
    @cached_property
    def patent_cpc(self) -> DataFrame:
        return classes.build_patent_cpc(self.sources["cpc_current"], self.patent_utility)

    def patent_cpc_level(self, level: int) -> DataFrame:
        return self._memo(
            f"patent_cpc{level}",
            lambda: classes.build_patent_cpc_level(
                self.patent_cpc, self.sources["cpc_lookup"], level
            ),
        )

    def class_patents(self, level: int) -> DataFrame:
        """cpc{level}_patent_info rows with ``class`` and ``patent_number`` kept."""
        return self._memo(
            f"class_patents{level}",
            lambda: classes.build_class_patents(self.patent_utility, self.patent_cpc_level(level)),
        )

    def class_members(self, level: int) -> DataFrame:
        return self._memo(f"class_members{level}", lambda: classes.class_members(self.class_patents(level)))

    @cached_property
    def assignee_rows(self) -> DataFrame:
        return classes.rows_by_patent(self.assignee_links, "asg_id")

    @cached_property
    def inventor_rows(self) -> DataFrame:
        return classes.rows_by_patent(self.inventor_links, "inv_id")

    @cached_property
    def country_rows(self) -> DataFrame:
        return classes.rows_by_patent(self.patent_extra_info, "patent_first_inv_country")

    def assignee_counts(self, level: int) -> DataFrame:
        return self._memo(
            f"assignee_counts{level}",
            lambda: classes.build_class_counts(self.class_members(level), self.assignee_rows, "asg_id"),
        )

    def inventor_counts(self, level: int) -> DataFrame:
        return self._memo(
            f"inventor_counts{level}",
            lambda: classes.build_class_counts(self.class_members(level), self.inventor_rows, "inv_id"),
        )

    def country_counts(self, level: int) -> DataFrame:
        return self._memo(
            f"country_counts{level}",
            lambda: classes.build_class_counts(
                self.class_members(level), self.country_rows, "patent_first_inv_country"
            ),
        )

    def _memo(self, key: str, make) -> DataFrame:
        memo = self.__dict__.setdefault("_memo_tables", {})
        if key not in memo:
            memo[key] = make()
        return memo[key]

    def table(self, name: str) -> DataFrame:
        """An output as it is computed, or one of the tables behind the outputs."""
        kind, level = name[:-1], name[-1:]
        if kind in ("class_patents", "class_members", "assignee_counts", "inventor_counts", "country_counts"):
            return getattr(self, kind)(int(level))
        return self.output(name) if name in OUTPUT_NAMES else getattr(self, name)

    # ----- public outputs ---------------------------------------------------------------
    def patent_info(self, level: int) -> DataFrame:
        return self.class_patents(level).select(*classes.PATENT_INFO_COLUMNS)

    def patent_info_top5(self, level: int, by: str) -> DataFrame:
        return classes.build_patent_info_top5(self.class_patents(level), by)

    def assignee_cnts(self, level: int) -> DataFrame:
        return classes.name_assignee_counts(self.assignee_counts(level), self.clean_assignee)

    def assignee_cnts_top5(self, level: int) -> DataFrame:
        # Names are looked up after the ranking, on at most five rows per class.
        top = classes.top5_by_count(self.assignee_counts(level), "asg_id")
        return classes.name_assignee_counts(top, self.clean_assignee)

    def inventor_cnts(self, level: int) -> DataFrame:
        return classes.name_inventor_counts(self.inventor_counts(level), self.clean_inventor)

    def inventor_cnts_top5(self, level: int) -> DataFrame:
        top = classes.top5_by_count(self.inventor_counts(level), "inv_id")
        return classes.name_inventor_counts(top, self.clean_inventor)

    def country_cnts_top5(self, level: int) -> DataFrame:
        return classes.top5_by_count(self.country_counts(level), "patent_first_inv_country")

    def output(self, name: str) -> DataFrame:
        """The public form of one of :data:`OUTPUT_NAMES`."""
        fixed = {
            "assignee": lambda: self.clean_assignee,
            "inventor": lambda: self.clean_inventor,
            "patent_utility_temp": lambda: self.patent_utility_temp,
            "patent_abstract": lambda: self.patent_abstract,
            "application": lambda: self.application_dates,
            "patn_citation": lambda: self.patn_citation,
            "patent_utility": lambda: self.patent_utility,
            "patent_assignee": lambda: self.assignee_links.select(
                "pid", "patent_number", "asg_id", "asg_str"
            ),
            "patent_inventor": lambda: self.inventor_links.select(
                "pid", "patent_number", "inv_id", "inv_str"
            ),
            "patent_extra_info": lambda: self.patent_extra_info,
            "inventor_lastknown_location": lambda: self.inventor_lastknown_location,
            "patent_cpc": lambda: self.patent_cpc,
        }
        if name in fixed:
            return fixed[name]()
        per_level = {
            "patent_cpc{L}": self.patent_cpc_level,
            "cpc{L}_patent_info": self.patent_info,
            "cpc{L}_patent_info_grant_date_top5": lambda lv: self.patent_info_top5(lv, "grant_date"),
            "cpc{L}_patent_info_citation_top5": lambda lv: self.patent_info_top5(lv, "citation"),
            "cpc{L}_assignee_cnts": self.assignee_cnts,
            "cpc{L}_assignee_cnts_top5": self.assignee_cnts_top5,
            "cpc{L}_inventor_cnts": self.inventor_cnts,
            "cpc{L}_inventor_cnts_top5": self.inventor_cnts_top5,
            "cpc{L}_country_cnts": self.country_counts,
            "cpc{L}_country_cnts_top5": self.country_cnts_top5,
        }
        for level in (3, 4):
            for pattern, make in per_level.items():
                if pattern.replace("{L}", str(level)) == name:
                    return make(level)
        raise KeyError(f"unknown output {name!r}; known outputs: {', '.join(OUTPUT_NAMES)}")
