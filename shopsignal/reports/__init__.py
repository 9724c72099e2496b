"""E-commerce reports on the event table: conversion, products, shoppers and reach."""
