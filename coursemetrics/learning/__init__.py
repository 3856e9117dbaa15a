"""Machine learning on the stored data: predictions, student segmentation, anomaly detection and recommendations."""
