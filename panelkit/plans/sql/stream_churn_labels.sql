$churn_labels
