"""Default parameters of the jobs, in one place."""

from datetime import datetime, timezone

# Zone type label that marks an area; every other label makes the zone a road.
AREA_LABEL = "区域"
# Zone type label of a road, used only when auditing labels.
ROAD_LABEL = "路线"

# Half-width of the square around a road vertex: 0.00015 degrees, as held in
# single precision by the original settings file.
ROAD_HALF_WIDTH = 0.0001500000071246177

# An area counts a vehicle with more than this many pings inside its box.
DWELL_THRESHOLD = 10

# Length of an occupancy window, in minutes.
WINDOW_MINUTES = 30

# Cell size, in degrees, of the grid that turns box matching into an equi-join.
GRID_CELL = 0.001

# Elastic-net training settings of the regression job.
ELASTIC_NET_REG = 0.3
ELASTIC_NET_ALPHA = 0.8

# Penalty of the regularised road line fit.
ROAD_FIT_REG = 0.00003
ROAD_FIT_ALPHA = 0.0001

# Gradient-descent training settings.
GD_ITERATIONS = 100
GD_TOLERANCE = 0.001

# Example run used by the catalogue of ready-made queries: a busy half hour of
# the sample data, both ends included, reported as computed at its end.
EXAMPLE_START = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)
EXAMPLE_END = datetime(2026, 3, 2, 12, 30, 0, tzinfo=timezone.utc)
EXAMPLE_AS_OF = EXAMPLE_END

# Features up to which gradient descent works from their moments (their number squared).
GD_MOMENT_FEATURES = 256
