"""Default dashboard menu options, for deployments without their own menu tables."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.schemas import SECTOR_MENU, STATE_MENU, to_ddl

# Selectable sectors. COP and DEV also have trends, but are omitted because they don't apply to new businesses.
SECTOR_LABELS = {
    "AGR": "Agriculture",
    "BUS": "Business",
    "EDU": "Education",
    "ENV": "Environment",
    "GOV": "Government",
    "HLH": "Health",
    "MED": "Media",
    "NGO": "Non-profits",
}

# The postal codes of the fifty states and the District of Columbia.
STATE_LABELS = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}


def default_sector_menu(spark: SparkSession) -> DataFrame:
    """Return the default sector options as ``sector_code`` and ``sector_label``."""
    return spark.createDataFrame(list(SECTOR_LABELS.items()), to_ddl(SECTOR_MENU))


def default_state_menu(spark: SparkSession) -> DataFrame:
    """Return the default state options as ``state_code`` and ``state_label``."""
    return spark.createDataFrame(list(STATE_LABELS.items()), to_ddl(STATE_MENU))
