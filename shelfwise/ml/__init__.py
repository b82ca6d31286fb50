"""Best-seller models and product segmentation, built on Spark ML."""
