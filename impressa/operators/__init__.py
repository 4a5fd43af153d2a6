"""DataFrame-to-DataFrame operators: conversion, merge, reports and profiles."""
