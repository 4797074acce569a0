"""The study's stages as lazy DataFrames over the raw tables.

``StudyFrames`` composes crosswalks, location, name and score joins and the
panels into one logical plan per output.  Nothing runs until an output is
used, except the crosswalk key check, which must fail before any join.
Staged entry points write these same frames stage by stage instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from plantpanel.plans import crosswalk, geocoding, panels
from plantpanel.sources.tables import RawTables


class StudyFrames:
    """Lazy frames of every stage, built from ``RawTables``."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    # Crosswalks -----------------------------------------------------------
    @cached_property
    def states(self) -> DataFrame:
        return crosswalk.state_crosswalk(self.raw.code_sheet_rows)

    @cached_property
    def counties(self) -> DataFrame:
        return crosswalk.county_crosswalk(self.raw.code_sheet_rows)

    @cached_property
    def county_lookup(self) -> DataFrame:
        return crosswalk.county_name_lookup(self.states, self.counties)

    # Capacity -------------------------------------------------------------
    @cached_property
    def located_capacity(self) -> DataFrame:
        """Located capacity rows with the ``_located`` marker."""
        return geocoding.locate_capacity(self.raw.capacity_records, self.raw.plant_locations)

    @cached_property
    def coded_capacity(self) -> DataFrame:
        """Coded capacity rows with ``_located`` and ``_coded`` markers."""
        return geocoding.geocode(self.located_capacity, self.county_lookup, null_state_matches=True)

    @cached_property
    def county_scores(self) -> DataFrame:
        return geocoding.county_scores(self.raw.shale_scores)

    @cached_property
    def scored_capacity(self) -> DataFrame:
        """Scored capacity rows with all three markers."""
        return geocoding.attach_scores(self.coded_capacity, self.county_scores)

    @cached_property
    def county_year_panel(self) -> DataFrame:
        return panels.county_year_panel(geocoding.without_markers(self.scored_capacity))

    @cached_property
    def plant_level_panel(self) -> DataFrame:
        return panels.plant_level_panel(geocoding.without_markers(self.scored_capacity))

    @cached_property
    def capacity_cells(self) -> DataFrame:
        """Scored capacity reduced to what the fits on either panel need."""
        return panels.capacity_cells(geocoding.without_markers(self.scored_capacity))

    # Generation -----------------------------------------------------------
    @cached_property
    def located_generation(self) -> DataFrame:
        return geocoding.locate_generation(self.raw.generation_records, self.raw.plant_locations)

    @cached_property
    def coded_generation(self) -> DataFrame:
        return geocoding.geocode(
            self.located_generation, self.county_lookup, null_state_matches=False
        )
