"""wearwatch: find machines close to failure from run-to-failure sensor telemetry, on Spark.

The library reads landed telemetry text and the live reading feed, cleans and deduplicates it,
prepares features (flat-sensor removal, healthy-period selection, deltas, standardisation,
rolling means and sliding windows), fits Gaussian z-score detectors and applies saved
convolutional variational-autoencoder detectors, calibrates alarm thresholds on healthy data,
and evaluates unit alarms against remaining-useful-life labels.

Every step is a Spark DataFrame job: series operators partition by unit and split very long
units into overlapping cycle segments, percentiles are computed exactly without gathering a
group into one task, and the network kernels run batched on executors through Arrow.
"""

__version__ = "0.1.0"
