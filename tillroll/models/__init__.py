"""Models trained on purchase data: segmentation, churn, spend, revenue and recommendations."""
