"""Rice study: train a neural network to classify varieties from a directory of images, and explain its predictions."""
