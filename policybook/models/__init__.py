"""Statistical and machine learning models for the book of business."""
