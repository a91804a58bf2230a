"""Model fitting: least squares, class-balanced logistic regression and neural networks."""
