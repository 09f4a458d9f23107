"""Model fitting and scoring: topic inference and training, prior estimation, and models built on topic mixes."""
