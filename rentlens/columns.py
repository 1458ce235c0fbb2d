"""Listing column groups and defaults shared by all jobs."""

from datetime import date

AS_OF = date(2025, 12, 1)
SEED = 42

SPLITS = ("train", "val", "test")
SPLIT_SHARES = {"train": 0.6, "val": 0.2, "test": 0.2}
SPLIT_COLUMNS = ("split", "legacy_split")
IS_TRAIN = "split = 'train'"
IS_VAL = "split = 'val'"
IS_HELD_OUT = "split IN ('val', 'test')"
UNKNOWN_MARKET = "Unknown Market"

LOAD_COLUMNS = ("row_id", "export_file", "exported_at")
LOCATION_COLUMNS = (
    "property_address",
    "market_name",
    "submarket_name",
    "submarket_cluster",
    "city",
    "state_code",
    "zip",
    "county_name",
    "building_park",
    "country",
    "cross_street",
)
CATEGORY_COLUMNS = (
    "building_class",
    "building_status",
    "secondary_type",
    "for_sale_status",
    "tenancy",
    "in_flood_area",
    "flood_zone",
    "construction_material",
    "heating",
    "sprinklers",
    "services",
    "zoning",
)
DOUBLE_COLUMNS = (
    "latitude",
    "longitude",
    "star_rating",
    "rba",
    "available_sf",
    "for_sale_price",
    "last_sale_price",
    "percent_leased",
    "vacancy_pct",
    "typical_floor_size",
    "parking_ratio",
    "parking_spaces",
    "loading_docks",
    "elevators",
    "stories",
    "days_on_market",
    "land_acres",
    "land_sf",
    "office_sf",
    "origination_amount",
    "taxes_per_sf",
    "taxes_total",
    "avg_weighted_rent",
    "avg_direct_rent",
)
YEAR_COLUMNS = ("year_built", "year_renovated", "tax_year")
TEXT_NUMBER_COLUMNS = (
    "rent",
    "ceiling_ht",
    "cranes",
    "drive_ins",
    "operating_expenses",
    "tax_expenses",
)
DATE_COLUMNS = ("last_sale_date", "flood_map_date", "origination_date")
IGNORED_COLUMNS = (
    "property_id",
    "property_type",
    "property_name",
    "owner_name",
    "parcel_number",
    "amenities",
    "hotel_class",
    "unit_count",
    "maturity_date",
)

MEASURE_COLUMNS = DOUBLE_COLUMNS + YEAR_COLUMNS + TEXT_NUMBER_COLUMNS
LISTING_COLUMNS = LOCATION_COLUMNS + CATEGORY_COLUMNS + MEASURE_COLUMNS + DATE_COLUMNS

# These are averages of a building's own rents, so using them in a rent model would leak the target.
RENT_LEAKAGE_COLUMNS = ("avg_weighted_rent", "avg_direct_rent")
PREDICTOR_COLUMNS = tuple(
    name for name in MEASURE_COLUMNS if name not in ("rent", *RENT_LEAKAGE_COLUMNS)
)
