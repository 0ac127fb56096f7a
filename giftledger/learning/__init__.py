"""Distributed model training and inference. Only model parameters are collected to the driver."""
