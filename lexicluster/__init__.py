"""Distributed clustering of text reviews on Apache Spark.

The library turns a corpus of reviews into sparse word-count or TF-IDF
features, groups the documents with k-means (a Lloyd loop in passes over
packed documents), k-means with a k-means|| start,
bisecting k-means or a Gaussian mixture, and reports each cluster's size,
squared error and leading terms as a DataFrame or a pretty-printed JSON file.

Every table is a DataFrame; nothing proportional to the corpus is collected
to the Spark driver.
"""

__version__ = "0.1.0"
