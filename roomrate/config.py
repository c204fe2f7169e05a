"""Listing-specific constants shared by the jobs.

Values here fix the meaning of the cleaned data (valid categories, fill
rules, reference dates, the grid size) and the defaults of the searches.
"""

from __future__ import annotations

# Raw snapshot columns kept at ingest, in landing order, plus the city tag.
KEPT_COLUMNS = [
    "id", "name", "description", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
    "latitude", "longitude", "room_type", "property_type", "accommodates", "bedrooms", "beds",
    "bathrooms_text", "amenities", "price", "minimum_nights", "maximum_nights",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "host_id", "host_since",
    "host_is_superhost", "host_listings_count", "host_identity_verified", "instant_bookable",
    "availability_365", "calculated_host_listings_count", "reviews_per_month",
]

# Declared types of the raw listing table (text stays text until cleaning parses it).
RAW_TYPES = {
    "id": "bigint", "name": "string", "description": "string",
    "neighbourhood_cleansed": "string", "neighbourhood_group_cleansed": "string",
    "latitude": "double", "longitude": "double", "room_type": "string",
    "property_type": "string", "accommodates": "bigint", "bedrooms": "double",
    "beds": "double", "bathrooms_text": "string", "amenities": "string", "price": "string",
    "minimum_nights": "bigint", "maximum_nights": "bigint", "number_of_reviews": "bigint",
    "review_scores_rating": "double", "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double", "review_scores_checkin": "double",
    "review_scores_communication": "double", "review_scores_location": "double",
    "review_scores_value": "double", "host_id": "bigint", "host_since": "string",
    "host_is_superhost": "string", "host_listings_count": "double",
    "host_identity_verified": "string", "instant_bookable": "string",
    "availability_365": "bigint", "calculated_host_listings_count": "bigint",
    "reviews_per_month": "double", "city": "string", "snapshot_id": "bigint",
    "scraped_at": "timestamp_ntz", "src_order": "bigint",
}
RAW_COLUMNS = list(RAW_TYPES)

CITIES = ["nyc", "la", "chi"]
# Latitude and longitude of the city centres.
CITY_CENTRES = {"nyc": (40.7128, -74.0060), "la": (34.0522, -118.2437), "chi": (41.8781, -87.6298)}
# Nearest training listings whose prices describe a location.
PRICE_NEIGHBOURS = 10

# The four room types a listing may keep; anything else becomes OTHER.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
OTHER = "Other"
UNKNOWN = "Unknown"

# Yes/no text columns turned into 0/1 integers, and the spellings that mean yes.
FLAG_COLUMNS = ["host_is_superhost", "host_identity_verified", "instant_bookable"]
TRUE_SPELLINGS = ["t", "true"]

# Columns whose nulls mean "none": review scores, review counts and availability.
REVIEW_SCORE_COLUMNS = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value",
]
ZERO_FILL_COLUMNS = REVIEW_SCORE_COLUMNS + [
    "number_of_reviews", "reviews_per_month", "availability_365",
]

# Outlier rule: keep max(q1 - k*iqr, floor) <= price <= max(q3 + k*iqr, min_cap).
IQR_K = 3.0
IQR_FLOOR = 5.0
IQR_MIN_CAP = 50.0

MIN_NIGHTS_CAP = 365
TENURE_AS_OF = "2024-12-31"
DAYS_PER_YEAR = 365.25
PROPERTY_TOP_K = 15
AMENITY_MIN_FREQ = 0.01
AMENITY_PREFIX = "amenity_"
AMENITY_NAME_LEN = 40

# Raw text columns dropped once parsed.

# Walkability grid: cell = rint(degrees / GRID_DEG).
GRID_DEG = 0.001
DAILY_FETCH_LIMIT = 4900
SCORE_OK = 1
SCORE_STATUS = {1: "ok", 2: "not yet calculated", 41: "quota exceeded"}

SPLIT_SEED = 42
TEST_SHARE_PER_MILLE = 200

# Numeric columns the linear scaler logs with ln(1 + x) before filling and scaling.
LOG_COLUMNS = ["minimum_nights", "number_of_reviews", "reviews_per_month"]
SCALER_COLUMNS = [
    "accommodates", "bedrooms", "beds", "bathrooms", "minimum_nights", "number_of_reviews",
    "reviews_per_month", "availability_365", "review_scores_rating", "years_as_host",
    "amenity_count", "walkscore", "transit_score", "bike_score",
]
CATEGORICAL_COLUMNS = [
    "room_type", "property_type", "city", "neighbourhood_cleansed",
    "neighbourhood_group_cleansed",
]
NON_FEATURE_COLUMNS = ["id", "host_id", "snapshot_id", "src_order", "price_usd", "log_price"]

# The eight interaction products: output name, left factor, right factor.
INTERACTIONS = [
    ("bedrooms_x_accommodates", "bedrooms", "accommodates"),
    ("rating_x_superhost", "review_scores_rating", "host_is_superhost"),
    ("amenity_count_x_accommodates", "amenity_count", "accommodates"),
    ("bedrooms_x_walkscore", "bedrooms", "walkscore"),
    ("tenure_x_superhost", "years_as_host", "host_is_superhost"),
    ("bathrooms_x_accommodates", "bathrooms", "accommodates"),
    ("rating_x_amenity_count", "review_scores_rating", "amenity_count"),
    ("availability_x_reviews_per_month", "availability_365", "reviews_per_month"),
]
SCORE_COLUMNS = ["walkscore", "transit_score", "bike_score"]
PCA_COMPONENT_PREFIX = "pca_amenity_"
PCA_VARIANCE_TARGET = 0.8

# Quote form defaults for fields the form does not ask.
QUOTE_DEFAULTS = {
    "property_type": "Entire rental unit",
    "number_of_reviews": 20,
    "reviews_per_month": 1.5,
    "availability_365": 180,
    "minimum_nights": 2,
    "maximum_nights": 365,
    "host_listings_count": 1.0,
    "calculated_host_listings_count": 1,
    "host_identity_verified": 1,
    "instant_bookable": 0,
    "bathroom_shared": 0,
}
QUOTE_DEFAULT_WALKSCORE = 70
QUOTE_TRANSIT_RATIO = 0.9
QUOTE_BIKE_RATIO = 0.7
COMPARABLE_BAND_USD = 75.0
COMPARABLE_LIMIT = 500

# Linear model penalty grids (log10-spaced) and elastic-net mixing ratios.
RIDGE_ALPHAS = (-3.0, 4.0, 100)
LASSO_ALPHAS = (-4.0, 2.0, 50)
ENET_ALPHAS = (-4.0, 1.0, 30)
ENET_L1_RATIOS = [0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 1.0]
CV_FOLDS = 5

# Random forest grid: trees, depth (None = as deep as the library allows), minimum split size.
FOREST_TREES = [100, 200]
FOREST_DEPTHS = [20, 30, None]
FOREST_MIN_SPLITS = [2, 5, 10]

# Boosted trees search space.
BOOST_TRIALS = 30
BOOST_SPACE = {
    "learning_rate": (0.01, 0.3, "log"),
    "depth": (3, 8, "int"),
    "trees": (100, 500, "int"),
    "row_fraction": (0.6, 1.0, "linear"),
    "col_fraction": (0.6, 1.0, "linear"),
    "l1": (1e-4, 10.0, "log"),
    "l2": (1e-4, 10.0, "log"),
}
