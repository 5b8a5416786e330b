"""Jobs that fit, save and explain models. Each job reloads its saved model before making predictions."""
